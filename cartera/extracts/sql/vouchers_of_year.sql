SELECT * FROM voucher WHERE year(issued_at) = 2025
