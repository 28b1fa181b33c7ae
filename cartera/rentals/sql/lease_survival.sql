WITH observed AS (
    SELECT nullif(type_code, '') AS type_code,
           ended_at <= TIMESTAMP '2026-10-07 15:00:00' AS has_ended,
           if(has_ended, ended_at, TIMESTAMP '2026-10-07 15:00:00') AS until,
           floor(epoch(until - started_at) / 86400)::BIGINT AS tenure_days
    FROM (SELECT DISTINCT * FROM lease)
    JOIN rental_property USING (property_id)
    WHERE started_at <= TIMESTAMP '2026-10-07 15:00:00'
      AND (ended_at IS NULL OR ended_at > started_at)
),
per_length AS (
    SELECT type_code,
           tenure_days,
           sum(count(*)) OVER (PARTITION BY type_code ORDER BY tenure_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS ended_count
    FROM observed
    GROUP BY type_code, tenure_days
)
SELECT *,
       product(1 - ended_count / at_risk) OVER (PARTITION BY type_code ORDER BY tenure_days) AS survival
FROM per_length
WHERE ended_count > 0
