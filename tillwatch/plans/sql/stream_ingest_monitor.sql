WITH received AS (
    SELECT source_partition, date_trunc('hour', ingestion_timestamp) AS hour_start,
        count(*) FILTER (message_kind = 'OBJECT') AS consumed,
        count(*) - consumed AS errors,
        max(source_offset) AS max_offset
    FROM messages
    GROUP BY source_partition, hour_start
),
latencies AS (
    SELECT source_partition, date_trunc('hour', ingestion_timestamp) AS hour_start, avg(latency_ms) AS mean
    FROM bronze
    GROUP BY ALL
)
SELECT received.*, coalesce(mean, 0) AS avg_latency_ms
FROM received LEFT JOIN latencies USING (source_partition, hour_start)
