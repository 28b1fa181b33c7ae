WITH unpaid AS (
    SELECT *, DATE '2026-10-07' - issued_at::DATE AS days
    FROM voucher
    ANTI JOIN payment USING (voucher_id)
    WHERE voucher_id IS NOT NULL
)
SELECT plan_id,
       CASE WHEN days <= 30 THEN '0-30'
            WHEN days <= 90 THEN '31-90'
            WHEN days <= 365 THEN '91-365'
            WHEN days > 365 THEN 'over 365'
            ELSE 'undated' END AS age_band,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS unpaid_cost,
       coalesce(sum(cost) FILTER (year(issued_at) >= 2025), 0)::BIGINT AS collectable_cost
FROM unpaid
LEFT JOIN patient USING (patient_id)
GROUP BY ALL
