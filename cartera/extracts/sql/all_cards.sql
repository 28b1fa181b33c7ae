SELECT * FROM card
