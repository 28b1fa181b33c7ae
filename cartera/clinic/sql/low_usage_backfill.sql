WITH used AS (
    SELECT year(issued_at) AS data_year, patient_id, count(voucher_id) AS vouchers, sum(cost) AS cost
    FROM voucher
    WHERE issued_at IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *,
           round(avg(vouchers) OVER (PARTITION BY data_year))::BIGINT AS threshold,
           patient_id IN (SELECT patient_id FROM patient) AS is_known
    FROM used
)
SELECT data_year,
       threshold,
       (SELECT count(*) FROM patient) - count(*) FILTER (is_known AND vouchers > threshold)
           AS low_patients,
       (SELECT count(*) FROM patient) - count(*) FILTER (is_known AND vouchers > 0)
           AS unused_patients,
       coalesce(sum(cost) FILTER (is_known AND vouchers <= threshold), 0)::BIGINT AS low_cost
FROM judged
GROUP BY data_year, threshold
