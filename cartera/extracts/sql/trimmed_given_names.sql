SELECT patient_id, nullif(trim(given_name, ' '), '') AS given_name FROM patient
