WITH printed AS (
    SELECT *, [
        if(abs(number) > 99999999, repeat('#', 11), lpad(format('{:t.}', number), 11, ' '))
        FOR number IN [doctor_id, base_salary, round(base_salary * 1.15)::BIGINT]
    ] AS padded
    FROM doctor
    JOIN code_list ON list_name = 'job_position' AND code_id = position_id
    WHERE contains(lower(description), 'atención')
)
SELECT concat(padded[1], '-', check_digit) AS national_id,
       description AS position_name,
       concat('$', padded[2]) AS salary,
       concat('$', padded[3]) AS raised_salary
FROM printed
ORDER BY raised_salary DESC
