SELECT patient_id, (20261007 - strftime(born_at, '%Y%m%d')::BIGINT) // 10000 AS age FROM patient
