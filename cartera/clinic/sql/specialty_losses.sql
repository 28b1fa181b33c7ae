WITH per_name AS (
    SELECT nullif(description, '') AS name,
           count(*) AS voucher_count,
           sum(cost)::BIGINT AS amount,
           min(issued_at) AS oldest
    FROM voucher
    ANTI JOIN payment USING (voucher_id)
    JOIN doctor_specialty USING (doctor_id)
    JOIN code_list ON list_name = 'specialty' AND code_id = specialty_id
    WHERE voucher_id IS NOT NULL
    GROUP BY name
)
SELECT upper(name) AS specialty,
       voucher_count,
       CASE WHEN abs(amount) > 999999999 THEN repeat('#', 13)
            ELSE lpad(if(amount < 0, '-$', '$') || format('{:t.}', abs(amount)), 13, ' ') END AS loss,
       strftime(oldest, '%d-%m-%Y') AS oldest_date,
       if(year(oldest) >= 2025, 'COBRABLE', 'INCOBRABLE') AS status
FROM per_name
ORDER BY voucher_count, amount DESC NULLS FIRST
