SELECT tenant_id, count(tenant_id) AS leases FROM lease GROUP BY ALL HAVING leases >= 3
