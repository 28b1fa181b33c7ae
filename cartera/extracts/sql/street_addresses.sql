SELECT * FROM rental_property WHERE nullif(address, '') NOT ILIKE '%depto%'
