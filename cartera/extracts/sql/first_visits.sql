SELECT patient_id, min(issued_at) AS first_visit_at FROM voucher GROUP BY ALL
