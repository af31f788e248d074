SELECT transaction_id, first_ingested, first_written,
    date_diff('millisecond', first_ingested, first_written) AS lag_ms,
    CASE WHEN first_written IS NULL THEN 'NOT_WRITTEN' WHEN lag_ms >= 2000 THEN 'LATE' END AS status
FROM (SELECT transaction_id, min(ingestion_timestamp) AS first_ingested FROM bronze GROUP BY ALL)
LEFT JOIN (SELECT transaction_id, min(silver_processed_time) AS first_written FROM silver_writes GROUP BY ALL)
    USING (transaction_id)
WHERE transaction_id IS NOT NULL AND status IS NOT NULL
