SELECT row_number() OVER (ORDER BY paid_at, voucher_id, amount, bank_date) AS receipt_no, * FROM payment
