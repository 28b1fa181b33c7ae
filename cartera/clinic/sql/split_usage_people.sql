WITH RECURSIVE named AS (
    SELECT patient_id,
           born_at::DATE AS born_on,
           nullif(upper(trim(given_name, ' ')), '') AS given,
           nullif(upper(trim(unnest([surname, second_surname]), ' ')), '') AS family
    FROM patient
),
link AS (
    SELECT DISTINCT a.patient_id AS from_id, b.patient_id AS to_id
    FROM named AS a
    JOIN named AS b USING (born_on, given, family)
),
reach (patient_id, reached_id) AS (
    SELECT patient_id, patient_id FROM patient
    UNION
    SELECT patient_id, to_id FROM reach JOIN link ON from_id = reached_id
),
used AS (
    SELECT patient_id AS reached_id, count(voucher_id) AS vouchers, sum(cost) AS cost
    FROM voucher
    WHERE year(issued_at) = 2025
    GROUP BY patient_id
)
SELECT patient_id AS cluster_id,
       count(*) AS cluster_size,
       min(coalesce(vouchers, 0)) AS fewest_vouchers,
       sum(vouchers)::BIGINT AS voucher_count,
       coalesce(sum(cost), 0)::BIGINT AS total_cost,
       (SELECT round(avg(vouchers))::BIGINT FROM used) AS threshold
FROM reach
LEFT JOIN used USING (reached_id)
GROUP BY patient_id
HAVING patient_id = min(reached_id) AND fewest_vouchers <= threshold AND voucher_count > threshold
