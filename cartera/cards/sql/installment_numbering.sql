SELECT row_number() OVER (ORDER BY card_id, due_at, transaction_id, installment_no, amount)
           AS sequence_no,
       card_id, installment_no, amount, due_at, transaction_id
FROM installment
