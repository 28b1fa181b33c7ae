SELECT * FROM voucher
