SELECT round(avg(vouchers))::BIGINT AS threshold
FROM (SELECT count(voucher_id) AS vouchers FROM voucher WHERE year(issued_at) = 2025 GROUP BY patient_id)
