WITH billed AS (
    SELECT doctor_id, sum(cost)::BIGINT AS amount
    FROM voucher
    WHERE year(issued_at) = 2025
    GROUP BY doctor_id
)
SELECT concat(
           CASE WHEN abs(doctor_id) > 99999999 THEN repeat('#', 11)
                ELSE if(doctor_id < 0, '-', ' ')
                     || regexp_replace(printf('%08d', abs(doctor_id)), '(..)(...)(...)', '\1.\2.\3') END,
           '-', check_digit
       ) AS national_id,
       upper(concat(given_name, ' ', surname, ' ', second_surname)) AS doctor_name,
       CASE WHEN abs(amount) > 99999999 THEN repeat('#', 12)
            ELSE lpad(if(amount < 0, '-$', '$') || format('{:t.}', abs(amount)), 12, ' ') END AS revenue,
       nullif(array_to_string([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(description, '[\pL\pN]+|[^\pL\pN]+')
       ], ''), '') AS unit_name
FROM doctor
JOIN billed USING (doctor_id)
JOIN code_list ON list_name = 'unit' AND code_id = unit_id
WHERE position_id NOT IN (100, 500, 600)
ORDER BY amount NULLS LAST
