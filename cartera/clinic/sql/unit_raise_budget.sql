WITH staff AS (
    SELECT unit_id,
           base_salary,
           position_id IN (
               SELECT code_id FROM code_list
               WHERE list_name = 'job_position' AND contains(lower(description), 'atención')
           ) AS is_raised,
           (SELECT sum(cost) FROM voucher
            WHERE voucher.doctor_id = doctor.doctor_id AND year(issued_at) = 2025) AS billed
    FROM doctor
)
SELECT unit_id,
       count(*) AS doctor_count,
       coalesce(sum(base_salary), 0)::BIGINT AS payroll,
       count(*) FILTER (is_raised) AS raised_count,
       coalesce(sum(round(base_salary * 1.15) - base_salary) FILTER (is_raised), 0)::BIGINT
           AS raise_cost,
       coalesce(sum(billed), 0)::BIGINT AS revenue
FROM staff
GROUP BY unit_id
