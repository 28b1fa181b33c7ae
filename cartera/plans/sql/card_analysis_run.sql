SELECT 'debtor' AS object_name, 'alias' AS object_kind, count(*) AS row_count FROM debtor
UNION ALL
SELECT 'card', 'alias', count(*) FROM card
UNION ALL
SELECT 'installment', 'alias', count(*) FROM installment
UNION ALL
SELECT 'occupation', 'alias', count(*) FROM code_list WHERE list_name = 'occupation'
UNION ALL
SELECT 'debtor_exposure', 'view', count(DISTINCT (debtor_id, credit_limit))
FROM card
SEMI JOIN installment USING (card_id)
JOIN debtor USING (debtor_id)
JOIN code_list ON list_name = 'occupation' AND code_id = occupation_id
WHERE description <> '' AND NOT contains(upper(description), 'INGENIERO')
UNION ALL
SELECT 'transaction_adjustment', 'table', if(
    bool_or(card_id IS NULL OR abs(card_id) > 999999999999999 OR abs(installment_count) > 999
            OR amount > 999999999999 OR length(description) > 200),
    0, count(*)
)
FROM card_transaction
JOIN code_list ON list_name = 'branch' AND code_id = branch_id
WHERE amount >= 200000 AND description[1] IN ('A', 'a')
