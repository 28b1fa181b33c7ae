SELECT * FROM lease WHERE ended_at IS NULL
