SELECT transaction_id,
       CASE WHEN abs(amount) > 999999999 THEN repeat('#', 13)
            ELSE lpad(if(amount < 0, '-$', '$') || format('{:t.}', abs(amount)), 13, ' ') END AS amount
FROM card_transaction
