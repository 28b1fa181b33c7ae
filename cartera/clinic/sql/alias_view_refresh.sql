WITH seen AS (
    SELECT 'before' AS stage, * FROM voucher WHERE year(recorded_at) < 2026
    UNION ALL
    SELECT 'after', * FROM voucher
)
SELECT stage,
       date_trunc('month', issued_at)::DATE AS month_start,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM seen
GROUP BY ALL
