SELECT property_id,
       rent,
       count(*) OVER peers AS peer_count,
       median(rent) OVER peers AS peer_median
FROM rental_property
WHERE rent > 0 AND district_id IS NOT NULL AND bedrooms IS NOT NULL AND type_code <> ''
WINDOW peers AS (PARTITION BY district_id, bedrooms, type_code)
QUALIFY rent * 5 < peer_median * 4
