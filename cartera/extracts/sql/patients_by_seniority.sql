SELECT patient_id, surname FROM patient ORDER BY born_at NULLS LAST, patient_id
