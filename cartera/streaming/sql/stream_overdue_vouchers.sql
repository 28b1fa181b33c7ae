WITH issued AS (
    SELECT voucher_id, min(issued_at) AS issued_at, min(issued_at) + INTERVAL 720 HOUR AS deadline_at
    FROM voucher
    WHERE voucher_id IS NOT NULL
    GROUP BY voucher_id
)
SELECT *
FROM issued
WHERE deadline_at <= TIMESTAMP '2026-10-07 15:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM payment WHERE payment.voucher_id = issued.voucher_id AND paid_at <= deadline_at
  )
