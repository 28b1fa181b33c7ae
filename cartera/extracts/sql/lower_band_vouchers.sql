SELECT * FROM voucher WHERE cost BETWEEN 15000 AND 25000
