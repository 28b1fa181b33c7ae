SELECT voucher_id, doctor_id, patient_id, cost, issued_at, visit_time, recorded_at
FROM voucher
WHERE voucher_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY voucher_id
    ORDER BY recorded_at DESC NULLS LAST, cost DESC NULLS LAST, doctor_id DESC NULLS LAST,
             patient_id DESC NULLS LAST, issued_at DESC NULLS LAST, visit_time DESC NULLS LAST
) = 1
