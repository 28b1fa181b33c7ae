SELECT transacted_at AS refunded_at, card_id, -amount AS refund FROM card_transaction WHERE amount < 0
