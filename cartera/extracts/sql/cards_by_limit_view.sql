SELECT * FROM card ORDER BY credit_limit DESC NULLS FIRST, card_id
