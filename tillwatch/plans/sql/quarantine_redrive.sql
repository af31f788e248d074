WITH repaired AS (
    SELECT DISTINCT source_partition, source_offset, ingestion_timestamp, transaction_id,
        regexp_replace(if(kind['timestamp'] = 'VARCHAR', member['timestamp'], NULL), '(Z|[+-]\d\d:\d\d)$', '') AS sent,
        CASE
            WHEN kind['timestamp'] IN ('BIGINT', 'UBIGINT') AND regexp_full_match(member['timestamp'], '\d{13}')
                THEN epoch_ms(member['timestamp']::BIGINT)
            WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?)?')
                AND sent NOT LIKE '0000%'
                THEN try_cast(sent || substr('yyyy-mm-dd 00:00:00', length(sent) + 1) AS TIMESTAMP)
        END AS moment,
        CASE
            WHEN kind['amount'] IS NOT NULL THEN cents
            WHEN kind['Amount'] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(member['Amount'], '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(member['Amount'] AS DECIMAL(15, 2))
        END AS money,
        coalesce(transaction_id IS NOT NULL AND moment IS NOT NULL AND money >= 0.50, false) AS is_valid
    FROM bronze
    WHERE rejection IS NOT NULL
)
SELECT source_partition, source_offset, transaction_id,
    if(is_valid, moment, NULL) AS event_time,
    if(is_valid, money, NULL) AS amount,
    CASE
        WHEN NOT is_valid THEN 'STILL_INVALID'
        WHEN transaction_id NOT IN (SELECT transaction_id FROM first_deliveries) AND row_number() OVER (
            PARTITION BY transaction_id, is_valid ORDER BY ingestion_timestamp, source_partition, source_offset
        ) = 1 THEN 'LOADED'
        ELSE 'DUPLICATE'
    END AS outcome
FROM repaired
