SELECT property_id, round(common_fee * 1.1)::BIGINT AS raised_fee FROM rental_property
