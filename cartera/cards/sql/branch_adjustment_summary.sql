WITH large AS (
    SELECT *, if(amount <= 300000, 5, if(amount <= 500000, 7, 0))::BIGINT AS rate_percent
    FROM card_transaction
    WHERE amount >= 200000
),
summary AS (
    SELECT branch_id,
           rate_percent,
           count(*) AS transaction_rows,
           count(DISTINCT card_id) AS card_count,
           sum(amount)::BIGINT AS total_amount,
           sum((amount * rate_percent + 50) // 100)::BIGINT AS total_adjustment
    FROM large
    GROUP BY ALL
)
SELECT *, total_adjustment / nullif(sum(total_adjustment) OVER (), 0) AS adjustment_share
FROM summary
