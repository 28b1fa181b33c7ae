SELECT branch_id, -sum(least(amount, 0)) / nullif(sum(greatest(amount, 0)), 0) AS refund_share
FROM card_transaction
GROUP BY ALL
