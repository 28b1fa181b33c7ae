WITH number (request_no, report, value, check_digit) AS (
    SELECT 1, 'property_listing', rent, NULL::VARCHAR
    FROM rental_property
    WHERE district_id IN (82, 84, 87) AND bedrooms IS NOT NULL AND rent < 350000
    UNION ALL
    SELECT 2, 'lease_tenure', round(span)::BIGINT, NULL
    FROM (SELECT epoch(coalesce(ended_at, TIMESTAMP '2026-10-07 15:00:00') - started_at) / 86400 AS span FROM lease)
    WHERE span >= 3650
    UNION ALL
    SELECT 3, 'lease_tenure_at_cutoff', round(span)::BIGINT, NULL
    FROM (SELECT epoch(coalesce(ended_at, TIMESTAMP '2026-10-07') - started_at) / 86400 AS span FROM lease)
    WHERE span >= 730
    UNION ALL
    SELECT 4, 'property_type_summary', round(avg(rent))::BIGINT, NULL
    FROM rental_property
    GROUP BY nullif(type_code, '')
    HAVING sum(rent) >= 400000 * count(rent)
    UNION ALL
    SELECT 5, 'doctor_revenue', doctor_id, check_digit
    FROM doctor
    JOIN code_list ON list_name = 'unit' AND code_id = unit_id
    WHERE position_id NOT IN (100, 500, 600)
      AND doctor_id IN (SELECT doctor_id FROM voucher WHERE year(issued_at) = 2025)
    UNION ALL
    SELECT 6, 'doctor_raise', round(base_salary * 1.15)::BIGINT, NULL
    FROM doctor
    JOIN code_list ON list_name = 'job_position' AND code_id = position_id
    WHERE contains(lower(description), 'atención')
)
SELECT request_no::BIGINT AS request_no,
       report,
       CASE request_no
           WHEN 1 THEN if(abs(value) >= 1e9, repeat('#', 13),
                          lpad(if(value < 0, '-$', '$') || format('{:,}', abs(value)), 13, ' '))
           WHEN 2 THEN if(value >= 1e5, repeat('#', 7), lpad(format('{:t.}', value), 7, ' '))
           WHEN 3 THEN if(value >= 1e4, repeat('#', 6), lpad(format('{:,}', value), 6, ' '))
           WHEN 4 THEN lpad(if(value >= 1e9, repeat('#', 13), format('${:t.}', value)), 23, ' ')
           WHEN 5 THEN concat(
               if(abs(value) >= 1e8, repeat('#', 11), if(value < 0, '-', ' ')
                  || regexp_replace(printf('%08d', abs(value)), '(..)(...)(...)', '\1,\2,\3')),
               '-', check_digit)
           ELSE concat('$', if(abs(value) >= 1e8, repeat('#', 11), lpad(format('{:,}', value), 11, ' ')))
       END AS printed,
       count(*) AS row_count
FROM number
GROUP BY ALL
