SELECT 'patient' AS object_name, 'alias' AS object_kind, count(*) AS row_count FROM patient
UNION ALL
SELECT 'voucher', 'alias', count(*) FROM voucher
UNION ALL
SELECT 'health_plan', 'alias', count(*) FROM code_list WHERE list_name = 'health_plan'
UNION ALL
SELECT 'health_system', 'alias', count(*) FROM code_list WHERE list_name = 'health_system'
UNION ALL
SELECT 'doctor_raise', 'view', count(*)
FROM doctor
JOIN code_list ON list_name = 'job_position' AND code_id = position_id
WHERE contains(lower(description), 'atención')
UNION ALL
SELECT 'after_hours_repricing', 'view', count(*)
FROM voucher
JOIN patient USING (patient_id)
JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
JOIN code_list AS system
  ON system.list_name = 'health_system' AND system.system_code = plan.system_code
WHERE year(issued_at) = 2025 AND visit_time > '17:15' AND system.system_code IN ('I', 'F')
