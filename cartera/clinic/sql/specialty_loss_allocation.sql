WITH per_doctor AS (
    SELECT doctor_id, coalesce(sum(cost), 0) AS loss
    FROM voucher
    ANTI JOIN payment USING (voucher_id)
    WHERE voucher_id IS NOT NULL
    GROUP BY doctor_id
),
shared AS (
    SELECT specialty_id,
           loss,
           count(*) OVER (PARTITION BY doctor_id) AS sharers,
           row_number() OVER (PARTITION BY doctor_id ORDER BY specialty_id) AS place
    FROM per_doctor
    LEFT JOIN doctor_specialty USING (doctor_id)
)
SELECT specialty_id,
       sum(loss)::BIGINT AS gross_loss,
       sum(if(place = 1, loss - loss // sharers * (sharers - 1), loss // sharers))::BIGINT
           AS allocated_loss
FROM shared
GROUP BY specialty_id
