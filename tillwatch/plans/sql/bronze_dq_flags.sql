SELECT *
FROM (
    SELECT source_partition, source_offset, ingestion_timestamp, transaction_id,
        unnest(['transaction_id', 'user_id', 'amount', 'timestamp']) AS field,
        unnest([transaction_id_flag, user_id_flag, amount_flag, timestamp_flag]) AS issue
    FROM bronze
)
WHERE issue IS NOT NULL
