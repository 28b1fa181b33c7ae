WITH last_year AS (
    SELECT * FROM voucher WHERE year(issued_at) = 2025
),
per_patient AS (
    SELECT count(voucher_id) AS vouchers FROM last_year GROUP BY patient_id
),
insured AS (
    SELECT patient_id,
           check_digit,
           (20261007 - strftime(born_at, '%Y%m%d')::BIGINT) // 10000 AS age,
           nullif(system.description, '') AS health_system
    FROM patient
    JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
    JOIN code_list AS system
      ON system.list_name = 'health_system' AND system.system_code = nullif(plan.system_code, '')
)
SELECT 2026::BIGINT AS calculation_year,
       patient_id,
       check_digit,
       age,
       count(voucher_id) AS voucher_count,
       coalesce(sum(cost), 0)::BIGINT AS total_cost,
       health_system
FROM insured
LEFT JOIN last_year USING (patient_id)
GROUP BY ALL
HAVING voucher_count <= (SELECT round(avg(vouchers)) FROM per_patient)
ORDER BY total_cost, age DESC NULLS FIRST
