WITH covered AS (
    SELECT property_id,
           unnest(range(greatest(started_at::DATE - DATE '2025-01-01', 0),
                        least(coalesce(ended_at::DATE - DATE '2025-01-01', 365), 365))) AS day
    FROM lease
    WHERE started_at IS NOT NULL
),
vacant AS (
    SELECT property_id, unnest(range(365)) AS day FROM rental_property
    EXCEPT
    SELECT property_id, day FROM covered
),
spell AS (
    SELECT property_id, count(*) AS days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY property_id ORDER BY day) AS run FROM vacant)
    GROUP BY property_id, run
)
SELECT property_id,
       coalesce(sum(days), 0)::BIGINT AS vacant_days,
       count(days) AS vacant_spells,
       coalesce(max(days), 0) AS longest_vacancy
FROM rental_property
LEFT JOIN spell USING (property_id)
GROUP BY property_id
