SELECT patient_id, lower(nullif(surname, '')) AS surname FROM patient
