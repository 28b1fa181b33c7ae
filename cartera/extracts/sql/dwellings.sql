SELECT * FROM rental_property WHERE type_code IN ('A', 'B', 'E')
