SELECT date_trunc('month', issued_at)::DATE AS month_start,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM voucher
GROUP BY ALL
