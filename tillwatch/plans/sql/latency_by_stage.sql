WITH spans AS (
    SELECT bronze_ingestion_time::DATE AS ingestion_date,
        unnest(['event_to_bronze', 'bronze_to_silver', 'end_to_end']) AS stage,
        unnest([
            epoch_us(bronze_ingestion_time) - epoch_us(event_time),
            epoch_us(silver_processed_time) - epoch_us(bronze_ingestion_time),
            epoch_us(silver_processed_time) - epoch_us(event_time)
        ]) / 1000 AS ms
    FROM card_transactions
)
SELECT ingestion_date, stage, count(*) AS measured, avg(ms) AS avg_ms, quantile_cont(ms, 0.95) AS p95_ms,
    if(p95_ms < 2000, 'PASSED', 'FAILED') AS sla_status
FROM spans
WHERE ms > 0
GROUP BY ingestion_date, stage
