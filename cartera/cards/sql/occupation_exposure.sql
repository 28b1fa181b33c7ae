WITH granted AS (
    SELECT debtor_id, count(*) AS cards, sum(credit_limit) AS credit FROM card GROUP BY debtor_id
),
owed AS (
    SELECT debtor_id, sum(amount) AS debt
    FROM (SELECT DISTINCT * FROM installment WHERE due_at > TIMESTAMP '2026-10-07 15:00:00')
    JOIN card USING (card_id)
    GROUP BY debtor_id
)
SELECT occupation_id,
       count(*) AS debtor_count,
       coalesce(sum(cards), 0)::BIGINT AS card_count,
       coalesce(sum(credit), 0)::BIGINT AS total_limit,
       coalesce(sum(debt), 0)::BIGINT AS total_debt,
       count(*) FILTER (coalesce(debt, 0) > coalesce(credit, 0)) AS over_limit_debtors
FROM debtor
LEFT JOIN granted USING (debtor_id)
LEFT JOIN owed USING (debtor_id)
GROUP BY occupation_id
