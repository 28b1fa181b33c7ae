SELECT card_id, round(avg(amount))::BIGINT AS avg_installment FROM installment GROUP BY ALL
