SELECT transaction_id,
       amount,
       CASE WHEN amount >= 200000 THEN 'large'
            WHEN amount > 0 THEN 'ordinary'
            WHEN amount < 0 THEN 'refund'
            ELSE 'void' END AS kind
FROM card_transaction
