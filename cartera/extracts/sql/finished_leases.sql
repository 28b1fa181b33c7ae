SELECT property_id, count(*) AS leases, count(ended_at) AS finished FROM lease GROUP BY ALL
