WITH dated AS (
    SELECT year(issued_at) AS issue_year, cost,
           coalesce(strftime(recorded_at, '%Y-%m'), 'undated') AS piece,
           coalesce(recorded_at < TIMESTAMP '2026-07-01', false) AS is_earlier
    FROM voucher
),
staged AS (
    SELECT 'loaded' AS stage, issue_year, cost, piece FROM dated WHERE is_earlier
    UNION ALL SELECT 'compacted', issue_year, cost, 'folded' FROM dated WHERE is_earlier
    UNION ALL SELECT 'resumed', issue_year, cost, if(is_earlier, 'folded', piece) FROM dated
)
SELECT stage, issue_year, count(DISTINCT piece) AS piece_count, count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM staged
GROUP BY stage, issue_year
