WITH totals AS (
    SELECT
        (SELECT count(DISTINCT (source_partition, source_offset)) FROM topic_messages) AS events_sent,
        (SELECT count(*) FROM bronze) AS bronze_count,
        count(*) AS silver_count,
        (epoch_us(max(silver_processed_time)) - (SELECT epoch_us(min(ingestion_timestamp)) FROM topic_messages)) / 1e6
            AS duration_seconds,
        count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_rows,
        (SELECT count(DISTINCT transaction_id) FROM bronze ANTI JOIN silver_writes USING (transaction_id))
            AS missing_ids
    FROM silver_writes
)
SELECT events_sent, bronze_count, silver_count, duration_seconds,
    CASE WHEN duration_seconds > 0 THEN events_sent / duration_seconds END AS throughput_per_sec,
    if(events_sent > 0, 100 * silver_count / events_sent, 0) AS success_rate,
    duplicate_rows, missing_ids
FROM totals
