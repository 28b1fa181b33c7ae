SELECT card.card_id,
       debtor_id,
       count(installment.card_id) AS installment_rows,
       sum(amount)::BIGINT AS total_amount,
       min(due_at) AS oldest_due_at
FROM card
LEFT JOIN installment USING (card_id)
GROUP BY ALL
