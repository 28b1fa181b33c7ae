SELECT doctor_id, voucher_id, cost, description AS specialty
FROM voucher
JOIN doctor_specialty USING (doctor_id)
JOIN code_list ON list_name = 'specialty' AND code_id = specialty_id
