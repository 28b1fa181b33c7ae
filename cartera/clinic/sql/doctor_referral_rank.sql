WITH RECURSIVE visit AS (
    SELECT DISTINCT patient_id, doctor_id, issued_at
    FROM voucher
    WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL AND issued_at IS NOT NULL
),
handover AS (
    SELECT lag(doctor_id) OVER path AS from_id, doctor_id AS to_id
    FROM visit
    WINDOW path AS (PARTITION BY patient_id ORDER BY issued_at, doctor_id)
    QUALIFY from_id <> to_id AND issued_at <= lag(issued_at) OVER path + INTERVAL 720 HOUR
),
node AS (
    SELECT doctor_id,
           sum(arrives)::BIGINT AS handovers_in,
           sum(1 - arrives)::BIGINT AS handovers_out,
           count(*) OVER () AS doctors
    FROM (SELECT unnest([from_id, to_id]) AS doctor_id, unnest([0, 1]) AS arrives FROM handover)
    GROUP BY doctor_id
),
ranked AS (
    SELECT *, 0 AS pass, 1 / doctors AS score FROM node
    UNION ALL
    SELECT doctor_id, handovers_in, handovers_out, doctors, pass + 1,
           0.15 / doctors + 0.85 * (
               coalesce(received, 0) + sum(if(handovers_out = 0, score, 0)) OVER () / doctors
           )
    FROM ranked
    LEFT JOIN (
        SELECT to_id, sum(score / handovers_out) AS received
        FROM ranked JOIN handover ON from_id = doctor_id
        GROUP BY to_id
    ) ON to_id = doctor_id
    WHERE pass < 10
)
SELECT doctor_id, handovers_in, handovers_out, score FROM ranked WHERE pass = 10
