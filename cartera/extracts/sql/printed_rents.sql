SELECT property_id,
       CASE WHEN abs(rent) > 999999999 THEN repeat('#', 13)
            ELSE lpad(if(rent < 0, '-$', '$') || format('{:t.}', abs(rent)), 13, ' ') END AS printed_rent
FROM rental_property
ORDER BY printed_rent DESC NULLS FIRST, property_id
