SELECT property_id, rent FROM rental_property WHERE rent > (SELECT avg(rent) FROM rental_property)
