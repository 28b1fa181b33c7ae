SELECT CASE WHEN regexp_full_match(bank_date, ' *[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} *')
             AND NOT contains(bank_date, '-0000')
            THEN try_strptime(trim(bank_date, ' '), '%d-%m-%Y')::DATE END AS booked_on,
       sum(amount)::BIGINT AS booked
FROM payment
GROUP BY ALL
