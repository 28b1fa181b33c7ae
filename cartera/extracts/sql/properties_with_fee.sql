SELECT * FROM rental_property WHERE common_fee IS NOT NULL
