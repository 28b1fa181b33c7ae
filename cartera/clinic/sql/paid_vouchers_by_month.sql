WITH flagged AS (
    SELECT *, voucher_id IN (SELECT voucher_id FROM payment) AS is_paid FROM voucher
)
SELECT doctor_id,
       date_trunc('month', issued_at)::DATE AS month_start,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS billed_cost,
       count(*) FILTER (is_paid) AS paid_rows,
       coalesce(sum(cost) FILTER (is_paid), 0)::BIGINT AS paid_cost
FROM flagged
GROUP BY ALL
