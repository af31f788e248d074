SELECT source_partition, source_offset, ingestion_timestamp, raw_payload,
    transaction_id_flag, user_id_flag, amount_flag, timestamp_flag, 'BRONZE' AS processing_stage
FROM bronze
