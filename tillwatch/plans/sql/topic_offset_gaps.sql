SELECT source_partition,
    lag(source_offset) OVER in_order + 1 AS first_missing,
    source_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(ingestion_timestamp) OVER in_order AS time_before,
    ingestion_timestamp AS time_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY source_partition ORDER BY source_offset)
QUALIFY missing_count > 0
