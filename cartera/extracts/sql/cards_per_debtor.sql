SELECT cards, count(*) AS debtors
FROM (SELECT count(*) AS cards FROM card WHERE debtor_id IS NOT NULL GROUP BY debtor_id)
GROUP BY cards
