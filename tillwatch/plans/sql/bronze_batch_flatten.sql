WITH elements AS (
    SELECT batch_id, flushed_at, batch_json,
        generate_subscripts(list, 1)::INT - 1 AS element_index,
        unnest(list) AS element
    FROM (SELECT *, json_extract(try_cast(batch_json AS JSON), '$[*]') AS list FROM flush_batches)
),
parts AS (
    SELECT *,
        if(json_type(element, '$.p') = 'VARCHAR', element ->> 'p', NULL) AS p,
        if(json_type(element, '$.q') = 'VARCHAR', element ->> 'q', NULL) AS q
    FROM elements
),
checked AS (
    SELECT *, [
        CASE WHEN json_valid(t)
            AND NOT regexp_matches(regexp_replace(t, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN t END
        FOR t IN [batch_json, p, q]
    ] AS strict
    FROM parts
)
SELECT batch_id, element_index,
    if(json_type(element, '$.part') LIKE '%BIGINT', try_cast(element ->> 'part' AS INT), NULL) AS source_partition,
    if(json_type(element, '$.off') LIKE '%BIGINT', try_cast(element ->> 'off' AS BIGINT), NULL) AS source_offset,
    flushed_at AS ingestion_timestamp,
    p AS raw_payload,
    strict[2] ->> 'transaction_id' AS transaction_id,
    strict[3] ->> 'transaction_id' AS transaction_id_flag,
    strict[3] ->> 'user_id' AS user_id_flag,
    strict[3] ->> 'amount' AS amount_flag,
    strict[3] ->> 'timestamp' AS timestamp_flag
FROM checked
WHERE strict[1] IS NOT NULL AND json_type(strict[2]) = 'OBJECT'
