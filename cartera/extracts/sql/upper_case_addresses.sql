SELECT property_id, upper(nullif(address, '')) AS address FROM rental_property
