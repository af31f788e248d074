WITH arrivals AS (
    SELECT ingestion_timestamp AS arrival, 'bronze' AS layer FROM bronze
    UNION ALL
    SELECT silver_processed_time, 'silver' FROM silver_writes
)
SELECT time_bucket(INTERVAL 3 SECOND, arrival + INTERVAL 2999999 MICROSECOND) AS poll_time,
    (sum(count(*) FILTER (layer = 'bronze')) OVER (ORDER BY poll_time))::BIGINT AS bronze_count,
    (sum(count(*) FILTER (layer = 'silver')) OVER (ORDER BY poll_time))::BIGINT AS silver_count,
    bronze_count - silver_count AS backlog
FROM arrivals
GROUP BY poll_time
