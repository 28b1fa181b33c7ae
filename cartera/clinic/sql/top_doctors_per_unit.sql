WITH billed AS (
    SELECT unit_id,
           doctor_id,
           coalesce(sum(cost) FILTER (year(issued_at) = 2025), 0)::BIGINT AS revenue,
           coalesce(sum(cost) FILTER (year(issued_at) = 2024), 0)::BIGINT AS previous_revenue
    FROM doctor
    JOIN voucher USING (doctor_id)
    WHERE unit_id IS NOT NULL AND position_id NOT IN (100, 500, 600)
    GROUP BY ALL
    HAVING bool_or(year(issued_at) = 2025)
)
SELECT unit_id,
       doctor_id,
       rank() OVER (PARTITION BY unit_id ORDER BY revenue DESC) AS revenue_rank,
       revenue,
       previous_revenue,
       sum(revenue) OVER (PARTITION BY unit_id)::BIGINT AS unit_revenue
FROM billed
QUALIFY revenue_rank <= 3
