SELECT branch_id,
       transacted_at::DATE AS business_day,
       count(*) AS transaction_count,
       sum(if(amount > 0, amount, 0))::BIGINT AS purchase_amount,
       sum(if(amount < 0, amount, 0))::BIGINT AS refund_amount,
       count(*) FILTER (amount >= 200000) AS large_count
FROM (SELECT DISTINCT * FROM card_transaction)
WHERE transacted_at IS NOT NULL
GROUP BY ALL
