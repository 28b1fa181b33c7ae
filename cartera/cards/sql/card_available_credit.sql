WITH to_come AS (
    SELECT DISTINCT * FROM installment WHERE due_at > TIMESTAMP '2026-10-07 15:00:00'
),
balance AS (
    SELECT card.*, coalesce(sum(amount), 0)::BIGINT AS outstanding, min(due_at) AS next_due_at
    FROM card
    LEFT JOIN to_come USING (card_id)
    GROUP BY ALL
)
SELECT *,
       credit_limit - outstanding AS available_credit,
       if(debtor_id IS NULL, NULL, sum(outstanding) OVER (PARTITION BY debtor_id))::BIGINT
           AS debtor_outstanding
FROM balance
