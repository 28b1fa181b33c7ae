SELECT 'id_null' AS rule_name, count(*) AS violations FROM voucher WHERE voucher_id IS NULL
UNION ALL
SELECT 'id_repeated', count(*)
FROM (SELECT 1 FROM voucher QUALIFY count(voucher_id) OVER (PARTITION BY voucher_id) > 1)
UNION ALL
SELECT 'patient_digits', count(*) FROM voucher WHERE abs(patient_id) > 99999999
UNION ALL
SELECT 'visit_time_length', count(*) FROM voucher WHERE length(visit_time) > 5
