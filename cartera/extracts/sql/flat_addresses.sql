SELECT * FROM rental_property WHERE address ILIKE '%depto%'
