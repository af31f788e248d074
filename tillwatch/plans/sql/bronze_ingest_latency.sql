SELECT row_number() OVER so_far AS consumed, ingestion_timestamp,
    count(latency_ms) OVER so_far AS measured,
    coalesce(avg(latency_ms) OVER so_far, 0) AS avg_latency_ms
FROM bronze
WINDOW so_far AS (ORDER BY ingestion_timestamp, source_partition, source_offset ROWS UNBOUNDED PRECEDING)
QUALIFY consumed % 100 = 0 OR consumed = count(*) OVER ()
