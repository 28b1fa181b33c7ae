SELECT district_id, nullif(type_code, '') AS type_code, bedrooms, count(*) AS properties
FROM rental_property
GROUP BY 1, 2, 3
