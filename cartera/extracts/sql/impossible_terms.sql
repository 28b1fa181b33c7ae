SELECT * FROM card_transaction WHERE (amount < 0 AND installment_count > 0) OR installment_count > 36
