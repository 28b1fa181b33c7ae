WITH movement AS (
    SELECT card_id, transacted_at AS moved_at, amount FROM (SELECT DISTINCT * FROM card_transaction)
    UNION ALL
    SELECT card_id, due_at, -amount FROM (SELECT DISTINCT * FROM installment)
),
running AS (
    SELECT card_id,
           credit_limit,
           moved_at,
           sum(sum(amount)) OVER (PARTITION BY card_id ORDER BY moved_at)::BIGINT AS balance
    FROM movement
    JOIN card USING (card_id)
    WHERE amount IS NOT NULL AND moved_at <= TIMESTAMP '2026-10-07 15:00:00'
    GROUP BY card_id, credit_limit, moved_at
)
SELECT card_id,
       moved_at AS breached_at,
       balance,
       min(moved_at) FILTER (balance <= credit_limit)
           OVER (PARTITION BY card_id ORDER BY moved_at DESC) AS recovered_at
FROM running
QUALIFY balance > credit_limit
    AND lag(balance, 1, 0) OVER (PARTITION BY card_id ORDER BY moved_at) <= credit_limit
