SELECT voucher_id FROM voucher
EXCEPT
SELECT voucher_id FROM payment
