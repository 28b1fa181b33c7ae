WITH per_type AS (
    SELECT nullif(type_code, '') AS type_code,
           count(nullif(type_code, '')) AS property_count,
           [round(avg(common_fee))::BIGINT, round(avg(rent))::BIGINT] AS means
    FROM rental_property
    GROUP BY 1
    HAVING sum(rent) >= 550000 * count(rent)
),
printed AS (
    SELECT *, [
        CASE WHEN abs(amount) > 999999999 THEN repeat('#', 13)
             ELSE if(amount < 0, '-$', '$') || format('{:t.}', abs(amount)) END
        FOR amount IN means
    ] AS money
    FROM per_type
),
type_name (type_code, description) AS (
    VALUES ('A', 'Casa'), ('B', 'Departamento'), ('C', 'Local'),
           ('D', 'Parcela sin casa'), ('E', 'Parcela con casa')
)
SELECT type_code,
       description,
       lpad(money[1], 20, ' ') AS avg_common_fee,
       property_count,
       lpad(money[2], 23, ' ') AS avg_rent
FROM printed
LEFT JOIN type_name USING (type_code)
ORDER BY type_code NULLS LAST
