WITH ranked AS (
    SELECT *, voucher_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY voucher_id
        ORDER BY recorded_at DESC NULLS LAST, cost DESC NULLS LAST, doctor_id DESC NULLS LAST,
                 patient_id DESC NULLS LAST, issued_at DESC NULLS LAST
    ) AS is_current
    FROM voucher
),
paid AS (
    SELECT voucher_id, coalesce(sum(amount), 0) AS paid
    FROM (SELECT DISTINCT * FROM payment)
    GROUP BY voucher_id
),
shown AS (
    SELECT doctor_id, true AS is_shown
    FROM doctor
    JOIN code_list ON list_name = 'unit' AND code_id = unit_id
    WHERE position_id NOT IN (100, 500, 600)
),
issued AS (
    SELECT * REPLACE (coalesce(cost, 0) AS cost)
    FROM ranked LEFT JOIN paid USING (voucher_id) LEFT JOIN shown USING (doctor_id)
    WHERE year(issued_at) = 2025
),
line (line_no, line_name, amount) AS (
    SELECT 1, 'reported', sum(cost) FROM issued WHERE is_shown
    UNION ALL SELECT 2, 'left_out', sum(cost) FROM issued WHERE is_shown IS NULL
    UNION ALL SELECT 3, 'no_id', -sum(cost) FROM issued WHERE voucher_id IS NULL
    UNION ALL SELECT 4, 'superseded', -sum(cost) FROM issued
              WHERE voucher_id IS NOT NULL AND NOT is_current
    UNION ALL SELECT 5, 'billed', sum(cost) FROM issued WHERE is_current
    UNION ALL SELECT 6, 'unpaid', -sum(cost) FROM issued WHERE is_current AND paid IS NULL
    UNION ALL SELECT 7, 'payment_gap', sum(paid - cost) FROM issued WHERE is_current
    UNION ALL SELECT 8, 'received', sum(paid) FROM issued WHERE is_current
)
SELECT line_no::BIGINT AS line_no, line_name, coalesce(amount, 0)::BIGINT AS amount FROM line
