SELECT doctor_id, unit_id, base_salary FROM doctor
