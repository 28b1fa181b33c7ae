WITH named AS (
    SELECT *, split('ene feb mar abr may jun jul ago sep oct nov dic', ' ')[month(started_at)] AS name
    FROM lease
)
SELECT property_id,
       format(strftime(started_at, '%d. {}. %Y'), name) AS spaced,
       format(strftime(started_at, '%d.{}.%Y'), name) AS dotted,
       strftime(started_at, '%d-%m-%Y') AS dashed,
       strftime(started_at, '%m-%Y') AS month_only
FROM named
