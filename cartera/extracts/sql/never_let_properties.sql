SELECT property_id FROM rental_property EXCEPT SELECT property_id FROM lease
