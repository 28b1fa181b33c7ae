WITH late AS (
    SELECT date_trunc('month', issued_at)::DATE AS month_start,
           system_code,
           CASE WHEN cost > 25000 THEN round(cost * 0.20)
                WHEN cost >= 15000 THEN round(cost * 0.15)
                ELSE 0 END AS extra
    FROM voucher
    JOIN patient USING (patient_id)
    JOIN code_list ON list_name = 'health_plan' AND code_id = plan_id
    WHERE issued_at IS NOT NULL AND visit_time > '17:15' AND system_code IN ('I', 'F')
)
SELECT month_start,
       count(*) FILTER (system_code = 'I') AS vouchers_i,
       sum(if(system_code = 'I', extra, 0))::BIGINT AS extra_i,
       count(*) FILTER (system_code = 'F') AS vouchers_f,
       sum(if(system_code = 'F', extra, 0))::BIGINT AS extra_f,
       sum(sum(extra)) OVER (PARTITION BY year(month_start) ORDER BY month_start)::BIGINT
           AS extra_year_to_date
FROM late
GROUP BY month_start
