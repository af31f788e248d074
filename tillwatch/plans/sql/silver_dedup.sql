SELECT transaction_id, row_id, user_id, amount, location, event_time, bronze_ingestion_time,
    count(*) OVER same_id AS deliveries,
    count(DISTINCT (user_id, amount, event_time)) OVER same_id > 1 AS has_conflict
FROM card_transactions
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (same_id ORDER BY bronze_ingestion_time, row_id) = 1
