SELECT * FROM card_transaction WHERE amount >= 200000
