WITH bill AS (
    SELECT voucher_id, cost FROM voucher
    WHERE voucher_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY voucher_id ORDER BY recorded_at DESC NULLS LAST, cost DESC NULLS LAST
    ) = 1
),
receipt AS (
    SELECT voucher_id, count(*) AS payments, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM payment WHERE voucher_id IS NOT NULL)
    GROUP BY voucher_id
)
SELECT voucher_id,
       cost AS billed,
       coalesce(payments, 0) AS payment_count,
       coalesce(amount, 0)::BIGINT AS paid,
       CASE WHEN bill.voucher_id IS NULL THEN 'orphan'
            WHEN receipt.voucher_id IS NULL THEN 'unpaid'
            WHEN billed IS NULL THEN 'unpriced'
            WHEN paid < billed THEN 'short'
            WHEN paid > billed THEN 'over'
            ELSE 'settled' END AS status
FROM bill
FULL JOIN receipt USING (voucher_id)
