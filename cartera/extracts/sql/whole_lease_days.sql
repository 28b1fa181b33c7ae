SELECT *, trunc(epoch(ended_at - started_at) / 86400)::BIGINT AS days FROM lease
