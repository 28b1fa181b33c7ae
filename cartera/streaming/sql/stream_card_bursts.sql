WITH marked AS (
    SELECT *, transacted_at > lag(transacted_at) OVER history + INTERVAL 600 SECOND AS breaks
    FROM (SELECT DISTINCT * FROM card_transaction)
    WHERE card_id IS NOT NULL AND transacted_at IS NOT NULL AND amount > 0
    WINDOW history AS (PARTITION BY card_id ORDER BY transacted_at)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY card_id ORDER BY transacted_at) AS burst
    FROM marked
)
SELECT card_id,
       min(transacted_at) AS first_at,
       max(transacted_at) AS last_at,
       count(*) AS purchase_count,
       sum(amount)::BIGINT AS total_amount
FROM numbered
GROUP BY card_id, burst
HAVING purchase_count >= 2 AND total_amount >= 200000
