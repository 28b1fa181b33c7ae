SELECT *, TIMESTAMP '2026-10-07 15:00:00' AS as_of
FROM lease
WHERE started_at <= as_of AND coalesce(ended_at > as_of, true)
