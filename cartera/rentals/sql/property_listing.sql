WITH printed AS (
    SELECT *, [
        CASE WHEN abs(amount) > 999999999 THEN repeat('#', 13)
             ELSE lpad(if(amount < 0, '-$', '$') || format('{:t.}', abs(amount)), 13, ' ') END
        FOR amount IN [rent, common_fee, CAST(round(common_fee * 1.1) AS BIGINT)]
    ] AS money
    FROM rental_property
    WHERE district_id IN (82, 84, 87) AND bedrooms IS NOT NULL AND rent < 600000
)
SELECT property_id,
       upper(nullif(address, '')) AS address,
       money[1] AS rent,
       money[2] AS common_fee,
       money[3] AS adjusted_fee,
       'Propiedad ubicada en comuna ' || district_id AS location
FROM printed
ORDER BY money[2] NULLS LAST, money[1] DESC
