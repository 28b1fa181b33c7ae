SELECT 'property_listing' AS report, count(*) AS row_count
FROM rental_property
WHERE district_id IN (82, 84, 87) AND bedrooms IS NOT NULL AND rent < 450000
UNION ALL
SELECT 'lease_tenure', count(*)
FROM lease
WHERE coalesce(ended_at, TIMESTAMP '2026-01-15 09:30:00') >= started_at + INTERVAL 1825 DAY
UNION ALL
SELECT 'lease_tenure_at_cutoff', count(*)
FROM lease
WHERE coalesce(ended_at, TIMESTAMP '2026-10-07') >= started_at + INTERVAL 1825 DAY
UNION ALL
SELECT 'property_type_summary', count(*)
FROM (SELECT 1 FROM rental_property GROUP BY nullif(type_code, '') HAVING avg(rent) >= 700000)
