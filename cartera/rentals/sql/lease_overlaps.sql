SELECT a.property_id,
       a.tenant_id AS tenant_a,
       b.tenant_id AS tenant_b,
       min(greatest(a.started_at, b.started_at)) AS first_overlap_at
FROM lease AS a
JOIN lease AS b ON a.property_id = b.property_id AND a.tenant_id < b.tenant_id
WHERE a.started_at IS NOT NULL
  AND b.started_at IS NOT NULL
  AND greatest(a.started_at, b.started_at) < least(a.ended_at, b.ended_at, TIMESTAMP 'infinity')
GROUP BY ALL
