SELECT patient_id,
       CASE WHEN abs(patient_id) > 99999999 THEN repeat('#', 11)
            ELSE if(patient_id < 0, '-', ' ')
                 || regexp_replace(printf('%08d', abs(patient_id)), '(..)(...)(...)', '\1.\2.\3')
       END AS file_number
FROM patient
