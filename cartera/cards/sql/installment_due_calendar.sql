WITH purchase AS (
    SELECT transaction_id, min(transacted_at) AS purchased_at
    FROM card_transaction
    GROUP BY transaction_id
),
calendar AS (
    SELECT date_trunc('month', purchased_at)::DATE AS purchase_month,
           date_trunc('month', due_at)::DATE AS due_month,
           count(*) AS installment_rows,
           coalesce(sum(amount), 0)::BIGINT AS due_amount
    FROM (SELECT DISTINCT * FROM installment)
    JOIN purchase USING (transaction_id)
    WHERE purchased_at IS NOT NULL AND due_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(due_amount) OVER from_here - due_amount)::BIGINT AS remaining_amount
FROM calendar
WINDOW from_here AS (PARTITION BY purchase_month ORDER BY due_month DESC)
