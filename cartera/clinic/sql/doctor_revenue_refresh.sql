WITH known AS (
    SELECT 'old' AS stage, * FROM voucher WHERE recorded_at < TIMESTAMP '2026-07-01'
    UNION ALL
    SELECT 'new', * FROM voucher WHERE recorded_at IS NOT NULL
),
current_voucher AS (
    SELECT * FROM known
    WHERE voucher_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stage, voucher_id
        ORDER BY recorded_at DESC, cost DESC NULLS LAST, doctor_id DESC NULLS LAST,
                 issued_at DESC NULLS LAST
    ) = 1
),
totals AS (
    SELECT doctor_id,
           year(issued_at) AS issue_year,
           sum(coalesce(cost, 0)) FILTER (stage = 'old')::BIGINT AS old_revenue,
           sum(coalesce(cost, 0)) FILTER (stage = 'new')::BIGINT AS new_revenue
    FROM current_voucher
    WHERE doctor_id IS NOT NULL AND issued_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN old_revenue IS NULL THEN 'insert'
            WHEN new_revenue IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind
FROM totals
WHERE old_revenue IS DISTINCT FROM new_revenue
