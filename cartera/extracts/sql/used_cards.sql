SELECT * FROM card WHERE card_id IN (SELECT card_id FROM card_transaction)
