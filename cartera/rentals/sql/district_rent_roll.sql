WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lease
        WHERE lease.property_id = rental_property.property_id
          AND started_at <= TIMESTAMP '2026-10-07 15:00:00'
          AND (ended_at IS NULL OR ended_at > TIMESTAMP '2026-10-07 15:00:00')
    ) AS is_let
    FROM rental_property
)
SELECT district_id,
       count(*) AS property_count,
       count(*) FILTER (is_let) AS leased_count,
       coalesce(sum(rent) FILTER (is_let), 0)::BIGINT AS leased_rent,
       coalesce(sum(rent) FILTER (NOT is_let), 0)::BIGINT AS vacant_rent,
       coalesce(sum(round(common_fee * 1.1) - common_fee) FILTER (is_let), 0)::BIGINT AS fee_increase
FROM flagged
GROUP BY district_id
