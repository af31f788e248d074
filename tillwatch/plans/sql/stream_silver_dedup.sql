SELECT row_id, transaction_id, user_id, amount, event_time, bronze_ingestion_time
FROM card_transactions
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id ORDER BY bronze_ingestion_time, row_id)
QUALIFY coalesce(lag(bronze_ingestion_time) OVER same_id < bronze_ingestion_time - INTERVAL 24 HOUR, true)
