SELECT patient_id,
       concat(
           if(abs(patient_id) > 99999999, repeat('#', 11), lpad(format('{:t.}', patient_id), 11, ' ')),
           '-', check_digit
       ) AS national_id,
       array_to_string([
           upper(run[1]) || lower(run[2:])
           FOR run IN regexp_extract_all(
               concat(given_name, ' ', surname, ' ', second_surname), '[\pL\pN]+|[^\pL\pN]+'
           )
       ], '') AS patient_name,
       strftime(born_at, '%d-%m-%Y') AS birth_date,
       (20261007 - strftime(born_at, '%Y%m%d')::BIGINT) // 10000 AS age
FROM patient
