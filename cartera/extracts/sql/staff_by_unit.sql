SELECT unit_id, base_salary, doctor_id
FROM doctor
ORDER BY unit_id NULLS LAST, base_salary DESC NULLS FIRST, doctor_id
