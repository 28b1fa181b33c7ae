SELECT *, coalesce(ended_at, TIMESTAMP '2026-10-07 15:00:00') AS measured_to FROM lease
