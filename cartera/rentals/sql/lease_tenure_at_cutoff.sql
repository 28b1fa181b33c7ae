WITH measured AS (
    SELECT *,
           epoch(coalesce(ended_at, TIMESTAMP '2026-10-07') - started_at) / 86400 AS span,
           split('ene feb mar abr may jun jul ago sep oct nov dic', ' ') AS month_names
    FROM lease
)
SELECT property_id,
       tenant_id,
       format(strftime(started_at, '%d.{}.%Y'), month_names[month(started_at)]) AS start_date,
       coalesce(format(strftime(ended_at, '%d.{}.%Y'), month_names[month(ended_at)]),
                'PROPIEDAD ACTUALMENTE ARRENDADA') AS end_date,
       if(round(span) > 9999, '######', lpad(format('{:t.}', round(span)::BIGINT), 6, ' ')) AS days,
       round(span / 365)::BIGINT AS years,
       CASE WHEN span >= 3650 THEN 'COMPROMISO DE VENTA'
            WHEN span >= 1825 THEN 'CLIENTE ANTIGUO'
            ELSE 'CLIENTE NUEVO' END AS status
FROM measured
WHERE span >= 365
ORDER BY days DESC
