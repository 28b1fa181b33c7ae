WITH placed AS (
    SELECT year(issued_at) AS issue_year, unit_id, month(issued_at) AS issue_month, cost, patient_id
    FROM voucher
    LEFT JOIN doctor USING (doctor_id)
    WHERE issued_at IS NOT NULL
)
SELECT CASE grouping(issue_year, unit_id, issue_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'unit' WHEN 3 THEN 'year' ELSE 'total'
       END AS grain,
       issue_year,
       unit_id,
       issue_month,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS revenue,
       count(DISTINCT patient_id) AS patient_count
FROM placed
GROUP BY ROLLUP (issue_year, unit_id, issue_month)
HAVING count(*) > 0
