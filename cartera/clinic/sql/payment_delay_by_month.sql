WITH delay AS (
    SELECT min(issued_at) AS issued, min(paid_at)::DATE - min(issued_at)::DATE AS days
    FROM voucher
    LEFT JOIN payment USING (voucher_id)
    WHERE voucher_id IS NOT NULL AND issued_at IS NOT NULL
    GROUP BY voucher_id
)
SELECT date_trunc('month', issued)::DATE AS month_start,
       count(*) AS vouchers,
       count(*) FILTER (days <= 0) AS paid_on_the_day,
       count(*) FILTER (days BETWEEN 1 AND 30) AS paid_in_term,
       count(*) FILTER (days > 30) AS paid_late
FROM delay
GROUP BY ALL
