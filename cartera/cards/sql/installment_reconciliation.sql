WITH expected AS (
    SELECT transaction_id, max(installment_count) AS expected_count, max(amount) AS expected_amount
    FROM card_transaction
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
found AS (
    SELECT transaction_id, count(*) AS dues, sum(amount) AS due_amount
    FROM (SELECT DISTINCT * FROM installment WHERE transaction_id IS NOT NULL)
    GROUP BY transaction_id
)
SELECT transaction_id,
       expected_count,
       coalesce(dues, 0) AS found_count,
       expected_amount,
       coalesce(due_amount, 0)::BIGINT AS found_amount,
       CASE WHEN expected.transaction_id IS NULL THEN 'orphan'
            WHEN found_count = 0 AND expected_count > 0 THEN 'missing'
            WHEN found_count <> expected_count THEN 'count'
            WHEN found_count > 0 AND found_amount <> expected_amount THEN 'amount' END AS problem
FROM expected
FULL JOIN found USING (transaction_id)
WHERE problem IS NOT NULL
