SELECT property_id, rent AS bare_rent, rent + coalesce(common_fee, 0) AS outlay FROM rental_property
