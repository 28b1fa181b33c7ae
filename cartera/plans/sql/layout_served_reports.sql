WITH line (report, id, check_digit, amount) AS (
    SELECT 'doctor_raise', doctor_id, check_digit, round(base_salary * 1.15)::BIGINT
    FROM doctor
    JOIN code_list ON list_name = 'job_position' AND code_id = position_id
    WHERE contains(lower(description), 'atención')
    UNION ALL
    SELECT 'after_hours_repricing', patient_id, check_digit,
           round(cost * CASE WHEN cost > 25000 THEN 1.20 WHEN cost >= 15000 THEN 1.15 ELSE 1 END)::BIGINT
    FROM voucher
    JOIN patient USING (patient_id)
    JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
    JOIN code_list AS system
      ON system.list_name = 'health_system' AND system.system_code = plan.system_code
    WHERE year(issued_at) = 2025 AND visit_time > '17:15' AND system.system_code IN ('I', 'F')
    UNION ALL
    SELECT 'debtor_exposure', debtor_id, check_digit, credit_limit - sum(amount)
    FROM debtor
    JOIN card USING (debtor_id)
    JOIN installment USING (card_id)
    JOIN code_list ON list_name = 'occupation' AND code_id = occupation_id
    WHERE description <> '' AND NOT contains(upper(description), 'INGENIERO')
    GROUP BY debtor_id, check_digit, credit_limit
)
SELECT report,
       count(id) AS row_count,
       count(DISTINCT if(abs(id) >= 1e8, '#', id::VARCHAR) || concat('-', check_digit)) AS id_count,
       coalesce(sum(amount) FILTER (abs(amount) < 1e8 OR report = 'debtor_exposure'), 0)::BIGINT
           AS control_total
FROM (VALUES ('doctor_raise'), ('after_hours_repricing'), ('debtor_exposure')) AS listed (report)
LEFT JOIN line USING (report)
GROUP BY report
