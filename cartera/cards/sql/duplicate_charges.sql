WITH charge AS (
    SELECT DISTINCT transaction_id, card_id, branch_id, amount, transacted_at
    FROM card_transaction
    WHERE amount > 0 AND transaction_id IS NOT NULL AND card_id IS NOT NULL
      AND branch_id IS NOT NULL AND transacted_at IS NOT NULL
)
SELECT *,
       lag(transaction_id) OVER alike AS previous_id,
       floor(epoch(transacted_at - lag(transacted_at) OVER alike))::BIGINT AS gap_seconds
FROM charge
WINDOW alike AS (PARTITION BY card_id, branch_id, amount ORDER BY transacted_at, transaction_id)
QUALIFY previous_id <> transaction_id
    AND transacted_at <= lag(transacted_at) OVER alike + INTERVAL 120 SECOND
