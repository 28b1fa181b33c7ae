SELECT property_id, common_fee FROM rental_property ORDER BY common_fee NULLS LAST, property_id
