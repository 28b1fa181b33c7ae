WITH visit AS (
    SELECT DISTINCT patient_id, doctor_id, issued_at::DATE AS day
    FROM voucher
    WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL AND issued_at IS NOT NULL
),
followed AS (
    SELECT visit.*,
           count(later.day) > 0 AS to_anyone,
           bool_or(later.doctor_id = visit.doctor_id) AS to_same_doctor
    FROM visit
    LEFT JOIN visit AS later
      ON later.patient_id = visit.patient_id AND later.day > visit.day AND later.day <= visit.day + 30
    GROUP BY ALL
)
SELECT doctor_id,
       count(*) AS visit_count,
       count(*) FILTER (to_anyone) AS returned_count,
       count(*) FILTER (to_same_doctor) AS same_doctor_count
FROM followed
GROUP BY doctor_id
