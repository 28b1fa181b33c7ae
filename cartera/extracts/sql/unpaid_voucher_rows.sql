SELECT voucher_id, patient_id, cost, issued_at
FROM voucher
ANTI JOIN payment USING (voucher_id)
WHERE voucher_id IS NOT NULL
