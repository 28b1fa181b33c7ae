SELECT transaction_id,
       amount,
       CASE WHEN amount < 200000 OR amount > 500000 THEN amount
            ELSE (amount * if(amount <= 300000, 105, 107) + 50) // 100 END AS adjusted_amount
FROM card_transaction
