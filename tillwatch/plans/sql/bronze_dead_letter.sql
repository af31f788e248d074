SELECT source_partition, source_offset, ingestion_timestamp, message_key, message,
    CASE
        WHEN message IS NULL OR regexp_full_match(message, '[ \t\r\n]*') THEN 'EMPTY'
        WHEN message_kind IS NOT NULL THEN 'NOT_OBJECT'
        ELSE 'MALFORMED'
    END AS reason
FROM messages
WHERE message_kind IS DISTINCT FROM 'OBJECT'
