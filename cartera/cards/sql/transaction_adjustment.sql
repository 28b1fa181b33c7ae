WITH candidate AS (
    SELECT card_id,
           installment_count,
           amount,
           transacted_at,
           array_to_string([
               upper(run[1]) || lower(run[2:])
               FOR run IN regexp_extract_all(description, '[\pL\pN]+|[^\pL\pN]+')
           ], '') AS address,
           amount + (amount * if(amount <= 300000, 5, if(amount <= 500000, 7, 0)) + 50) // 100
               AS adjusted_amount
    FROM card_transaction
    JOIN code_list ON list_name = 'branch' AND code_id = branch_id
    WHERE amount >= 200000 AND description[1] IN ('A', 'a')
)
SELECT row_number() OVER (ORDER BY card_id, transacted_at, amount, installment_count, address)
           AS analysis_id,
       *
FROM candidate
WHERE NOT EXISTS (
    SELECT 1 FROM candidate
    WHERE card_id IS NULL OR abs(card_id) > 999999999999999 OR abs(installment_count) > 999
       OR adjusted_amount > 999999999999 OR length(address) > 200
)
ORDER BY analysis_id
