SELECT voucher_id,
       patient_id,
       issued_at,
       recorded_at,
       system_code,
       cost,
       cost + (cost * if(cost > 25000, 20, if(cost >= 15000, 15, 0)) + 50) // 100 AS adjusted_cost
FROM (SELECT DISTINCT * FROM voucher)
JOIN patient USING (patient_id)
JOIN code_list ON list_name = 'health_plan' AND code_id = plan_id
WHERE visit_time > '17:15' AND system_code IN ('I', 'F')
