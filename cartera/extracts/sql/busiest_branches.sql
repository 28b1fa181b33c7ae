SELECT branch_id, count(*) AS transactions FROM card_transaction GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
