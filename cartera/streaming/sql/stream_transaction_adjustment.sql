-- The numbers are those of a stream that arrives as one batch.
SELECT row_number() OVER (
           ORDER BY card_id, installment_count, amount, transacted_at, branch_id, transaction_id
       ) AS analysis_id,
       transaction_id,
       card_id,
       installment_count,
       amount,
       transacted_at,
       branch_id,
       amount + (amount * if(amount <= 300000, 5, if(amount <= 500000, 7, 0)) + 50) // 100
           AS adjusted_amount
FROM card_transaction
JOIN code_list ON list_name = 'branch' AND code_id = branch_id
WHERE amount BETWEEN 200000 AND 999999999999
  AND abs(card_id) <= 999999999999999
  AND coalesce(abs(installment_count), 0) <= 999
  AND coalesce(length(description), 0) <= 200
