WITH counting AS (
    SELECT * REPLACE (nullif(visit_time, '') AS visit_time)
    FROM voucher
    WHERE voucher_id IS NOT NULL AND recorded_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY voucher_id, recorded_at
        ORDER BY cost DESC NULLS LAST, doctor_id DESC NULLS LAST, patient_id DESC NULLS LAST,
                 issued_at DESC NULLS LAST, visit_time DESC NULLS LAST
    )
),
opening AS (
    SELECT *, (doctor_id, patient_id, cost, issued_at, visit_time) AS content
    FROM counting
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY voucher_id ORDER BY recorded_at)
)
SELECT voucher_id, row_number() OVER history AS version_no,
       doctor_id, patient_id, cost, issued_at, visit_time,
       recorded_at AS valid_from, lead(recorded_at) OVER history AS valid_to
FROM opening
WINDOW history AS (PARTITION BY voucher_id ORDER BY recorded_at)
