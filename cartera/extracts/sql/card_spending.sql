SELECT card_id, sum(amount)::BIGINT AS spent FROM card_transaction GROUP BY ALL
