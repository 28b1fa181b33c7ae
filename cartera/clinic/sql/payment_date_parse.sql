SELECT voucher_id,
       amount,
       bank_date,
       CASE WHEN regexp_full_match(bank_date, ' *[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} *')
             AND NOT contains(bank_date, '-0000')
            THEN try_strptime(trim(bank_date, ' '), '%d-%m-%Y')::DATE END AS booked_on,
       CASE WHEN coalesce(trim(bank_date, ' '), '') = '' THEN 'missing'
            WHEN booked_on IS NULL THEN 'invalid'
            ELSE 'ok' END AS status
FROM payment
