SELECT debtor_id, occupation_id, upper(description) AS occupation_upper
FROM debtor
JOIN code_list ON list_name = 'occupation' AND code_id = occupation_id
WHERE starts_with(upper(description), 'INGENIERO')
