SELECT source_partition, source_offset, ingestion_timestamp, transaction_id, rejection AS reason
FROM bronze
WHERE rejection IS NOT NULL
