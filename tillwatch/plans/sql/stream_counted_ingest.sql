SELECT source_partition, source_offset,
    if(is_sound, 'BRONZE', 'DEAD_LETTER') AS outcome,
    least(consumed_before // 250 + 1, 3)::INT AS run_number,
    if(is_sound AND run_number < 3, consumed_before % 250 // 100 + 1, NULL)::INT AS batch_number
FROM (
    SELECT *, coalesce(message_kind = 'OBJECT', false) AS is_sound,
        count(*) FILTER (message_kind = 'OBJECT') OVER (
            ORDER BY ingestion_timestamp, source_partition, source_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS consumed_before
    FROM messages
)
