WITH elapsed AS (
    SELECT *, least(ended_at, TIMESTAMP '2026-10-07 15:00:00') AS until
    FROM (SELECT DISTINCT * FROM lease)
    WHERE property_id IS NOT NULL AND tenant_id IS NOT NULL AND until > started_at
),
marked AS (
    SELECT *, started_at > INTERVAL 24 HOUR + max(until) OVER (
        PARTITION BY property_id, tenant_id ORDER BY started_at, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS breaks
    FROM elapsed
),
numbered AS (
    SELECT *,
           count(*) FILTER (breaks) OVER (PARTITION BY property_id, tenant_id ORDER BY started_at) AS stay
    FROM marked
)
SELECT property_id,
       tenant_id,
       min(started_at) AS tenancy_start,
       max(until) AS tenancy_end,
       count(*) AS lease_count,
       floor(epoch(tenancy_end - tenancy_start) / 86400)::BIGINT AS tenure_days,
       CASE WHEN tenure_days >= 3650 THEN 'COMPROMISO DE VENTA'
            WHEN tenure_days >= 1825 THEN 'CLIENTE ANTIGUO'
            ELSE 'CLIENTE NUEVO' END AS status
FROM numbered
GROUP BY property_id, tenant_id, stay
