SELECT * FROM lease WHERE ended_at <= started_at
