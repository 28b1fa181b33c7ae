WITH lease_month AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', started_at), TIMESTAMP '2026-10-01', INTERVAL 1 MONTH
    )) AS cutoff
    FROM (SELECT DISTINCT * FROM lease)
)
SELECT cutoff::DATE AS month_start,
       CASE WHEN epoch(cutoff - started_at) / 86400 >= 3650 THEN 'COMPROMISO DE VENTA'
            WHEN epoch(cutoff - started_at) / 86400 >= 1825 THEN 'CLIENTE ANTIGUO'
            ELSE 'CLIENTE NUEVO' END AS status,
       count(*) AS lease_count
FROM lease_month
WHERE started_at <= cutoff AND (ended_at IS NULL OR ended_at > cutoff)
GROUP BY ALL
