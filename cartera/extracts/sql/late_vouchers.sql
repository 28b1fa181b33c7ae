SELECT * FROM voucher WHERE visit_time > '17:15'
