SELECT patient.patient_id, max(issued_at) AS last_visit_at
FROM patient
LEFT JOIN voucher ON voucher.patient_id = patient.patient_id AND year(issued_at) = 2025
GROUP BY ALL
