WITH closed (data_year) AS (
    VALUES (2024::BIGINT), (2025)
),
used AS (
    SELECT year(issued_at) AS issue_year, patient_id, count(voucher_id) AS vouchers
    FROM voucher
    GROUP BY ALL
),
insured AS (
    SELECT patient_id, count(*) AS entries
    FROM patient
    JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
    JOIN code_list AS system
      ON system.list_name = 'health_system' AND system.system_code = nullif(plan.system_code, '')
    GROUP BY patient_id, nullif(system.description, '')
)
SELECT data_year, 'doctor_revenue' AS report, (
    SELECT count(DISTINCT doctor_id)
    FROM doctor
    JOIN voucher USING (doctor_id)
    JOIN code_list ON list_name = 'unit' AND code_id = unit_id
    WHERE year(issued_at) = data_year AND position_id NOT IN (100, 500, 600)
) AS row_count
FROM closed
UNION ALL
SELECT data_year, 'specialty_losses', (
    SELECT count(DISTINCT coalesce(description, ''))
    FROM voucher
    ANTI JOIN payment USING (voucher_id)
    JOIN doctor_specialty USING (doctor_id)
    JOIN code_list ON list_name = 'specialty' AND code_id = specialty_id
    WHERE voucher_id IS NOT NULL
)
FROM closed
UNION ALL
SELECT data_year, 'low_usage_patients', (
    SELECT count(*)
    FROM insured
    WHERE entries * (
        SELECT coalesce(sum(vouchers), 0) FROM used
        WHERE used.patient_id = insured.patient_id AND issue_year = data_year
    ) <= (SELECT round(avg(vouchers)) FROM used WHERE issue_year = data_year)
)
FROM closed
