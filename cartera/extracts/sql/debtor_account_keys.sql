SELECT debtor_id, concat(debtor_id, '-', check_digit) AS account_key FROM debtor
