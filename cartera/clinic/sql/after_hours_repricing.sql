WITH late AS (
    SELECT patient.*, cost, visit_time, issued_at, plan.description AS plan_name,
           CASE WHEN cost > 25000 THEN 20 WHEN cost >= 15000 THEN 15 ELSE 0 END AS rate_percent
    FROM voucher
    JOIN patient USING (patient_id)
    JOIN code_list AS plan ON plan.list_name = 'health_plan' AND plan.code_id = plan_id
    JOIN code_list AS system
      ON system.list_name = 'health_system' AND system.system_code = plan.system_code
    WHERE year(issued_at) = 2025 AND visit_time > '17:15' AND system.system_code IN ('I', 'F')
),
printed AS (
    SELECT *, [
        if(abs(number) > 99999999, repeat('#', 11), lpad(format('{:t.}', number), 11, ' '))
        FOR number IN [patient_id, cost, cost + (cost * rate_percent + 50) // 100]
    ] AS padded
    FROM late
)
SELECT concat(padded[1], '-', check_digit) AS national_id,
       concat(given_name, ' ', surname, ' ', second_surname) AS patient_name,
       nullif(plan_name, '') AS health_system,
       concat('$', padded[2]) AS cost,
       visit_time,
       strftime(issued_at, '%m-%Y') AS visit_month,
       concat('$', padded[3]) AS adjusted_cost
FROM printed
