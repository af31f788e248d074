SELECT DISTINCT source_partition, source_offset, ingestion_timestamp, transaction_id,
    if(ingestion_timestamp < TIMESTAMP '2024-01-20', 1, 2) AS load_number
FROM bronze
