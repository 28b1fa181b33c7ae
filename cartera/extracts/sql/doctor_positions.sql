SELECT doctor_id, description AS position_name
FROM doctor
JOIN code_list ON list_name = 'job_position' AND code_id = position_id
