SELECT patient_id, plan.description AS plan_name, system.description AS system_name
FROM patient
JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
JOIN code_list AS system
  ON system.list_name = 'health_system' AND system.system_code = plan.system_code
WHERE plan.system_code <> ''
