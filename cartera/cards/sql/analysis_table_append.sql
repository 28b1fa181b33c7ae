WITH accepted AS (
    SELECT *, if(year(transacted_at) < 2026, 1, 2) AS batch
    FROM card_transaction
    JOIN code_list ON list_name = 'branch' AND code_id = branch_id
    WHERE amount >= 200000 AND description[1] IN ('A', 'a')
    QUALIFY count(*) FILTER (
        card_id IS NULL OR abs(card_id) > 999999999999999 OR abs(installment_count) > 999
        OR amount > 999999999999 OR length(description) > 200
    ) OVER (PARTITION BY batch) = 0
)
SELECT row_number() OVER (ORDER BY batch, card_id, transacted_at, amount, installment_count)
           AS analysis_id,
       card_id,
       installment_count,
       amount,
       transacted_at,
       amount + (amount * if(amount <= 300000, 5, if(amount <= 500000, 7, 0)) + 50) // 100
           AS adjusted_amount
FROM accepted
