WITH pointer (child_column, target, value) AS (
    SELECT 'lease.property_id', 'rental_property', property_id FROM lease
    UNION ALL SELECT 'doctor.unit_id', 'list unit', unit_id FROM doctor
    UNION ALL SELECT 'doctor.position_id', 'list job_position', position_id FROM doctor
    UNION ALL SELECT 'doctor_specialty.doctor_id', 'doctor', doctor_id FROM doctor_specialty
    UNION ALL SELECT 'doctor_specialty.specialty_id', 'list specialty', specialty_id FROM doctor_specialty
    UNION ALL SELECT 'patient.plan_id', 'list health_plan', plan_id FROM patient
    UNION ALL SELECT 'voucher.doctor_id', 'doctor', doctor_id FROM voucher
    UNION ALL SELECT 'voucher.patient_id', 'patient', patient_id FROM voucher
    UNION ALL SELECT 'payment.voucher_id', 'voucher', voucher_id FROM payment
    UNION ALL SELECT 'debtor.occupation_id', 'list occupation', occupation_id FROM debtor
    UNION ALL SELECT 'card.debtor_id', 'debtor', debtor_id FROM card
    UNION ALL SELECT 'card_transaction.card_id', 'card', card_id FROM card_transaction
    UNION ALL SELECT 'card_transaction.branch_id', 'list branch', branch_id FROM card_transaction
    UNION ALL SELECT 'installment.card_id', 'card', card_id FROM installment
    UNION ALL SELECT 'installment.transaction_id', 'card_transaction', transaction_id FROM installment
),
known (target, value) AS (
    SELECT 'list ' || list_name, code_id FROM code_list
    UNION SELECT 'rental_property', property_id FROM rental_property
    UNION SELECT 'doctor', doctor_id FROM doctor
    UNION SELECT 'patient', patient_id FROM patient
    UNION SELECT 'voucher', voucher_id FROM voucher
    UNION SELECT 'debtor', debtor_id FROM debtor
    UNION SELECT 'card', card_id FROM card
    UNION SELECT 'card_transaction', transaction_id FROM card_transaction
)
SELECT child_column,
       count(*) AS child_rows,
       count(*) FILTER (pointer.value IS NULL) AS null_rows,
       count(pointer.value) FILTER (known.value IS NULL) AS orphan_rows,
       count(DISTINCT pointer.value) FILTER (known.value IS NULL) AS orphan_values
FROM pointer
LEFT JOIN known USING (target, value)
GROUP BY child_column
