SELECT * EXCLUDE (until),
       date_diff('month', started_at, until) + CASE
           WHEN day(until) = day(started_at) THEN 0
           WHEN until::DATE = last_day(until) AND started_at::DATE = last_day(started_at) THEN 0
           ELSE (epoch(date_trunc('second', until) - date_trunc('month', until))
                 - epoch(date_trunc('second', started_at) - date_trunc('month', started_at)))
                / (86400 * 31)
       END AS months
FROM (SELECT *, coalesce(ended_at, TIMESTAMP '2026-10-07 15:00:00') AS until FROM lease)
