SELECT year(issued_at) AS issue_year,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost,
       max(recorded_at) AS last_recorded_at
FROM voucher
WHERE recorded_at < TIMESTAMP '2025-02-01' OR year(issued_at) IN (2025, 2026)
GROUP BY ALL
