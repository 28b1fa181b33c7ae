SELECT debtor_id,
       credit_limit,
       count(*) AS merged_cards,
       (sum(credit_limit) - credit_limit)::BIGINT AS uncounted_credit
FROM card
SEMI JOIN installment USING (card_id)
JOIN debtor USING (debtor_id)
JOIN code_list ON list_name = 'occupation' AND code_id = occupation_id
WHERE credit_limit IS NOT NULL AND description <> '' AND NOT contains(upper(description), 'INGENIERO')
GROUP BY debtor_id, credit_limit
HAVING merged_cards > 1
