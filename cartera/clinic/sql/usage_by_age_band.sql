SELECT nullif(system_code, '') AS system_code,
       CASE WHEN born_at::DATE <= DATE '2026-10-07'
            THEN (20261007 - strftime(born_at, '%Y%m%d')::BIGINT) // 100000 * 10 END AS age_from,
       count(DISTINCT patient.patient_id) AS patient_count,
       count(DISTINCT voucher.patient_id) AS patients_seen,
       count(voucher.patient_id) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost,
       total_cost / patient_count AS cost_per_patient
FROM patient
LEFT JOIN code_list ON list_name = 'health_plan' AND code_id = plan_id
LEFT JOIN voucher ON voucher.patient_id = patient.patient_id AND year(issued_at) = 2025
GROUP BY 1, 2
