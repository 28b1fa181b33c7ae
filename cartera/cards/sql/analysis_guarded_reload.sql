WITH reload (attempt, prefix) AS (
    VALUES (1::BIGINT, 'A'), (2, 'P'), (3, 'C')
),
candidate AS (
    SELECT upper(description)[1] AS prefix,
           amount,
           card_id IS NULL OR abs(card_id) > 999999999999999 OR abs(installment_count) > 999
               OR amount > 999999999999 OR length(description) > 200 AS is_bad
    FROM card_transaction
    JOIN code_list ON list_name = 'branch' AND code_id = branch_id
    WHERE amount >= 200000
),
outcome AS (
    SELECT attempt,
           prefix,
           count(amount) AS candidate_rows,
           count(*) FILTER (is_bad) AS bad_rows,
           bad_rows = 0 AS accepted,
           coalesce(sum(amount), 0)::BIGINT AS offered
    FROM reload
    LEFT JOIN candidate USING (prefix)
    GROUP BY attempt, prefix
)
SELECT * EXCLUDE (offered),
       coalesce(arg_max(candidate_rows, attempt) FILTER (accepted) OVER so_far, 0) AS table_rows,
       coalesce(arg_max(offered, attempt) FILTER (accepted) OVER so_far, 0) AS table_amount
FROM outcome
WINDOW so_far AS (ORDER BY attempt)
