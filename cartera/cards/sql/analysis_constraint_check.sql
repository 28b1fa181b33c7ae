WITH candidate AS (
    SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS copies
    FROM card_transaction
    LEFT JOIN code_list ON list_name = 'branch' AND code_id = branch_id
),
counted AS (
    SELECT count(*) FILTER (transaction_id IS NULL) AS key_null,
           count(*) FILTER (copies > 1) AS key_repeated,
           count(*) FILTER (card_id IS NULL) AS card_null,
           count(*) FILTER (length(ltrim(card_id::VARCHAR, '-')) > 15) AS card_digits,
           count(*) FILTER (length(ltrim(installment_count::VARCHAR, '-')) > 3) AS installment_digits,
           count(*) FILTER (length(ltrim(amount::VARCHAR, '-')) > 12) AS amount_digits,
           count(*) FILTER (length(description) > 200) AS address_length
    FROM candidate
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME rule_name VALUE violations)
