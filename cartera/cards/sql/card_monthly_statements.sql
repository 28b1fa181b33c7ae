WITH movement AS (
    SELECT card_id, transacted_at AS moved_at, amount, true AS is_purchase
    FROM (SELECT DISTINCT * FROM card_transaction)
    UNION ALL
    SELECT card_id, due_at, amount, false FROM (SELECT DISTINCT * FROM installment)
),
monthly AS (
    SELECT card_id,
           date_trunc('month', moved_at)::DATE AS month_start,
           sum(if(is_purchase, amount, 0))::BIGINT AS purchased,
           sum(if(is_purchase, 0, amount))::BIGINT AS billed
    FROM movement
    WHERE card_id IS NOT NULL AND amount IS NOT NULL AND moved_at < TIMESTAMP '2026-10-01'
    GROUP BY ALL
)
SELECT *,
       sum(purchased - billed) OVER (PARTITION BY card_id ORDER BY month_start)::BIGINT
           AS closing_balance
FROM monthly
