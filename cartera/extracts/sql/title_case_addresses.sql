SELECT property_id,
       nullif(array_to_string([
           upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(address, '[\pL\pN]+|[^\pL\pN]+')
       ], ''), '') AS address
FROM rental_property
