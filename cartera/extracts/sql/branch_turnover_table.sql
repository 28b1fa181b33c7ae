SELECT branch_id, count(*) AS transactions, coalesce(sum(amount), 0)::BIGINT AS turnover
FROM card_transaction
GROUP BY branch_id
