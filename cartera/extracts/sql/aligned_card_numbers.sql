SELECT card_id, printf('%20d', card_id) AS card_field FROM card
