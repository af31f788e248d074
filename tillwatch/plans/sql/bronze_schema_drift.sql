SELECT member_name,
    CASE
        WHEN member_kind = 'VARCHAR' THEN 'string'
        WHEN member_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member_kind)
    END AS json_type,
    count(*) AS row_count,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen,
    CASE json_type
        WHEN 'number' THEN member_name = 'amount'
        WHEN 'boolean' THEN member_name = 'is_fraud_simulated'
        WHEN 'string' THEN member_name IN (
            'transaction_id', 'user_id', 'name', 'credit_card', 'location', 'timestamp',
            'device_id', 'ip_address', 'merchant', 'category'
        )
        ELSE false
    END AS is_expected
FROM (
    SELECT ingestion_timestamp, unnest(map_keys(kind)) AS member_name, unnest(map_values(kind)) AS member_kind
    FROM bronze
)
GROUP BY member_name, json_type
