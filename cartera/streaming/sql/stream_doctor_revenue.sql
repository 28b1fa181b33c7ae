SELECT doctor_id, year(issued_at) AS issue_year, count(*) AS voucher_rows, sum(cost)::BIGINT AS revenue
FROM voucher
JOIN doctor USING (doctor_id)
WHERE issued_at IS NOT NULL AND position_id NOT IN (100, 500, 600)
GROUP BY ALL
