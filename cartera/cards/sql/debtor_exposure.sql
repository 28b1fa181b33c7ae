WITH per_limit AS (
    SELECT debtor_id,
           count(installment_no) AS installment_count,
           round(avg(amount))::BIGINT AS avg_installment,
           strftime(min(due_at), '%d-%m-%Y') AS oldest_due_date,
           (credit_limit - sum(amount))::BIGINT AS available_credit
    FROM card
    JOIN installment USING (card_id)
    GROUP BY debtor_id, credit_limit
)
SELECT concat(
           if(abs(debtor_id) > 99999999, repeat('#', 11), format('{:t.}', debtor_id)), '-', check_digit
       ) AS national_id,
       upper(concat(given_name, ' ', surname, ' ', second_surname)) AS debtor_name,
       installment_count,
       avg_installment,
       oldest_due_date,
       'SIN INFORMACION' AS phone,
       upper(description) AS occupation,
       available_credit
FROM per_limit
JOIN debtor USING (debtor_id)
JOIN code_list ON list_name = 'occupation' AND code_id = occupation_id
WHERE description <> '' AND NOT contains(upper(description), 'INGENIERO')
ORDER BY available_credit NULLS LAST
