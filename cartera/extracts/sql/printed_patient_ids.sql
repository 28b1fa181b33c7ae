WITH parts AS (
    SELECT patient_id,
           if(abs(patient_id) > 99999999, repeat('#', 11), NULL) AS overflow,
           format('{:t.}', patient_id) AS dotted,
           if(patient_id < 0, '-', ' ')
               || regexp_replace(printf('%08d', abs(patient_id)), '(..)(...)(...)', '\1.\2.\3') AS filled,
           concat('-', check_digit) AS ending
    FROM patient
)
SELECT patient_id,
       coalesce(overflow, filled) || ending AS zero_padded,
       coalesce(overflow, lpad(dotted, 11, ' ')) || ending AS space_padded,
       coalesce(overflow, dotted) || ending AS trimmed
FROM parts
