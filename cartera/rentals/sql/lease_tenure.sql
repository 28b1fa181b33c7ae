WITH measured AS (
    SELECT *,
           coalesce(ended_at, TIMESTAMP '2026-10-07 15:00:00') AS until,
           epoch(until - started_at) / 86400 AS span,
           date_diff('month', started_at, until) + CASE
               WHEN day(until) = day(started_at) THEN 0
               WHEN until::DATE = last_day(until) AND started_at::DATE = last_day(started_at) THEN 0
               ELSE (epoch(until - date_trunc('month', until))
                     - epoch(started_at - date_trunc('month', started_at))) / 86400 / 31
           END AS months,
           split('ene feb mar abr may jun jul ago sep oct nov dic', ' ') AS month_names
    FROM lease
)
SELECT property_id,
       tenant_id,
       format(strftime(started_at, '%d. {}. %Y'), month_names[month(started_at)]) AS start_date,
       coalesce(format(strftime(ended_at, '%d. {}. %Y'), month_names[month(ended_at)]),
                'PROPIEDAD ACTUALMENTE ARRENDAD') AS end_date,
       if(round(span) > 99999, '#######', lpad(format('{:t.}', round(span)::BIGINT), 7, ' ')) AS days,
       round(months / 12)::BIGINT AS years,
       CASE WHEN span >= 3650 THEN 'COMPROMISO DE VENTA'
            WHEN span >= 1825 THEN 'CLIENTE ANTIGUO'
            ELSE 'CLIENTE NUEVO' END AS status
FROM measured
WHERE span >= 365
ORDER BY span DESC
