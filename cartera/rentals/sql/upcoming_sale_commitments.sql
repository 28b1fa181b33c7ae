WITH signed AS (
    SELECT *, least(ended_at, TIMESTAMP '2027-10-07 15:00:00') AS until
    FROM lease
    WHERE until > started_at AND property_id IS NOT NULL AND tenant_id IS NOT NULL
),
opening AS (
    SELECT DISTINCT property_id, tenant_id, started_at AS tenancy_start
    FROM signed AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM signed AS earlier
        WHERE earlier.property_id = own.property_id
          AND earlier.tenant_id = own.tenant_id
          AND earlier.started_at < own.started_at
          AND own.started_at <= earlier.until + INTERVAL 24 HOUR
    )
),
stay AS (
    SELECT signed.property_id, signed.tenant_id, tenancy_start, max(until) AS tenancy_end
    FROM signed
    ASOF JOIN opening
      ON opening.property_id = signed.property_id AND opening.tenant_id = signed.tenant_id
     AND started_at >= tenancy_start
    GROUP BY ALL
)
SELECT property_id, tenant_id, tenancy_start,
       tenancy_start + INTERVAL 3650 DAY AS due_at,
       tenancy_end < due_at AS needs_renewal
FROM stay
WHERE tenancy_end >= TIMESTAMP '2026-10-07 15:00:00'
  AND due_at > TIMESTAMP '2026-10-07 15:00:00' AND due_at < TIMESTAMP '2027-10-07 15:00:00'
