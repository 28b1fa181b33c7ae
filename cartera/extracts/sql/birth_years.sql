SELECT patient_id, year(born_at) AS birth_year FROM patient
