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
)
SELECT patient_id, min(reached_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY patient_id
