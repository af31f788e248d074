WITH
-- DuckDB's parser also takes NaN, Infinity and trailing commas, so those are looked for outside the strings.
messages AS (
    SELECT *,
        CASE WHEN json_valid(message)
            AND NOT regexp_matches(regexp_replace(message, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN json_type(message) END AS message_kind
    FROM topic_messages
),
-- The lists are reversed because, of repeated member names, the last counts.
member_lists AS (
    SELECT *,
        list_reverse(json_keys(message)) AS names,
        list_reverse(json_type(message, '$.*')) AS kinds,
        list_reverse(json_extract_string(message, '$.*')) AS texts
    FROM (SELECT * REPLACE (if(message_kind = 'OBJECT', message, NULL) AS message) FROM messages)
    WHERE message IS NOT NULL
),
member_maps AS (
    SELECT source_partition, source_offset, ingestion_timestamp, message AS raw_payload,
        map_from_entries([(n, kinds[list_position(names, n)]) FOR n IN list_distinct(names)]) AS kind,
        map_from_entries([(n, texts[list_position(names, n)]) FOR n IN list_distinct(names)]) AS member
    FROM member_lists
),
read_members AS (
    SELECT *,
        member['transaction_id'] AS transaction_id,
        member['user_id'] AS user_id,
        member['location'] AS location,
        kind['amount'] IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS amount_is_number,
        CASE WHEN amount_is_number OR regexp_full_match(member['amount'], '-?[0-9]+(\.[0-9]+)?')
            THEN member['amount'] END AS amount_text,
        CASE WHEN regexp_full_match(
                member['timestamp'], '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?)?'
            ) AND member['timestamp'] NOT LIKE '0000%'
            THEN try_cast(member['timestamp'] || substr('yyyy-mm-dd 00:00:00', length(member['timestamp']) + 1)
                AS TIMESTAMP)
        END AS event_time
    FROM member_maps
),
bronze AS (
    SELECT *,
        try_cast(amount_text AS DOUBLE) AS amount,
        nullif(greatest(epoch_us(ingestion_timestamp) - epoch_us(event_time), 0), 0) / 1000 AS latency_ms,
        CASE WHEN transaction_id IS NULL THEN 'MISSING' END AS transaction_id_flag,
        CASE WHEN user_id IS NULL THEN 'MISSING' END AS user_id_flag,
        CASE
            WHEN kind['amount'] = 'NULL' THEN 'MISSING'
            WHEN kind['amount'] IS NULL
                OR (kind['amount'] = 'BOOLEAN' AND member['amount'] = 'false')
                OR (amount_is_number AND amount <= 0) THEN 'INVALID_VALUE_NON_POSITIVE'
        END AS amount_flag,
        CASE
            WHEN event_time IS NULL THEN 'INVALID_FORMAT'
            WHEN event_time > ingestion_timestamp THEN 'FUTURE_DATE'
        END AS timestamp_flag,
        try_cast(amount_text AS DECIMAL(15, 2)) AS cents,
        CASE
            WHEN transaction_id IS NULL THEN 'MISSING_ID'
            WHEN event_time IS NULL THEN 'BAD_TIMESTAMP'
            WHEN amount_text IS NULL OR (cents IS NULL AND amount > 0) THEN 'BAD_AMOUNT'
            WHEN cents IS NULL OR cents < 0.50 THEN 'NON_POSITIVE_AMOUNT'
        END AS rejection
    FROM read_members
),
first_deliveries AS (
    SELECT * REPLACE (cents AS amount),
        CASE
            WHEN cents >= 50000000.50 THEN 'High amount (>50M)'
            WHEN kind['is_fraud_simulated'] = 'BOOLEAN' AND member['is_fraud_simulated'] = 'true'
                THEN 'Simulated fraud pattern'
        END AS fraud_reason,
        fraud_reason IS NOT NULL AS is_fraud
    FROM bronze
    WHERE rejection IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingestion_timestamp, source_partition, source_offset
    ) = 1
),
write_pairs AS (
    SELECT transaction_id, ingestion_timestamp, silver_processed_time,
        date_diff('millisecond', ingestion_timestamp, silver_processed_time) AS latency_ms
    FROM bronze JOIN silver_writes USING (transaction_id)
),
silver AS (
    SELECT *,
        CASE
            WHEN round(amount) > 50000000 THEN 'High amount (>50M)'
            WHEN is_fraud_simulated THEN 'Simulated fraud pattern'
        END AS fraud_reason,
        fraud_reason IS NOT NULL AS is_fraud,
        CASE
            WHEN round(amount) > 50000000 THEN 95
            WHEN round(amount) > 10000000 THEN 70
            WHEN round(amount) > 5000000 THEN 40
            ELSE 10
        END::DECIMAL(5, 2) AS risk_score,
        CASE
            WHEN location IN ('Jakarta', 'Surabaya') THEN 'HIGH'
            WHEN location IN ('Bandung', 'Medan') THEN 'MEDIUM'
            ELSE 'LOW'
        END AS location_risk_level,
        hour(event_time)::INT AS hour_of_day,
        dayofweek(event_time)::INT AS day_of_week,
        event_time::DATE AS event_date
    FROM card_transactions
    WHERE round(amount) > 0
),
masked_silver AS (
    SELECT * REPLACE (
        name[1] || '****' || name[-1] AS name,
        '****-****-****-' || credit_card[-4:] AS credit_card,
        regexp_extract(ip_address, '^[^.]*') || '.***.***.***' AS ip_address
    )
    FROM silver
),
quality_verdicts AS (
    SELECT row_id,
        transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
            AS is_complete,
        coalesce(amount > 0 AND event_time <= bronze_ingestion_time, false) AS is_accurate,
        coalesce(list_sum([
            if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5) FOR digit, place IN list_reverse(digits)
        ]) % 10 = 0, false) AS is_consistent,
        coalesce(bronze_ingestion_time BETWEEN event_time AND event_time + INTERVAL 2 SECOND, false) AS is_timely,
        coalesce(location IN (FROM known_locations), false) AS is_valid
    FROM (
        SELECT *,
            if(regexp_full_match(credit_card, '[0-9 -]*'), regexp_extract_all(credit_card, '[0-9]')::INT[], NULL)
                AS digits
        FROM card_transactions
    )
),
user_links AS (
    WITH uses AS (
        SELECT DISTINCT user_id, unnest(['card', 'device']) AS kind, unnest([credit_card, device_id]) AS thing
        FROM card_transactions
    )
    SELECT DISTINCT own.user_id, other.user_id AS neighbour
    FROM uses AS own JOIN uses AS other USING (kind, thing)
    WHERE thing <> '' AND own.user_id <> other.user_id
),
refresh_runs (run_time) AS (
    VALUES (TIMESTAMP '2024-01-20 23:55'), (TIMESTAMP '2024-01-30 12:00'), (TIMESTAMP '2024-01-30 18:30')
),
-- What each scheduled refresh saw of Silver and, with a null run time, the whole of it.
silver_per_run AS (
    SELECT * FROM silver JOIN refresh_runs ON silver_processed_time <= run_time
    UNION ALL
    SELECT *, NULL FROM silver
),
daily_per_run AS (
    SELECT run_time, event_date AS summary_date,
        count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_transactions,
        (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
        sum(amount) AS total_amount,
        coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
        (round(100 * sum(risk_score) / count(*)) / 100)::DECIMAL(5, 2) AS avg_risk_score,
        first(location ORDER BY location_rows DESC, location) FILTER (location IS NOT NULL) AS top_fraud_location,
        first(hour_of_day ORDER BY hour_rows DESC, hour_of_day) AS top_fraud_hour,
        count(DISTINCT user_id) AS unique_users_affected
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY run_time, event_date, location) AS location_rows,
            count(*) OVER (PARTITION BY run_time, event_date, hour_of_day) AS hour_rows
        FROM silver_per_run
        WHERE event_date = coalesce(run_time::DATE, event_date)
    )
    GROUP BY run_time, event_date
),
hourly_per_run AS (
    SELECT run_time, date_trunc('hour', event_time) AS hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
        count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_transactions,
        (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
        sum(amount) AS total_amount
    FROM silver_per_run
    WHERE event_time >= coalesce(run_time - INTERVAL 24 HOUR, event_time)
    GROUP BY run_time, hour_start
),
locations_per_run AS (
    SELECT run_time, location,
        count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_transactions,
        (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
        sum(amount) AS total_amount,
        CASE
            WHEN 100 * fraud_transactions / total_transactions > 10 THEN 'CRITICAL'
            WHEN 100 * fraud_transactions / total_transactions > 5 THEN 'HIGH'
            WHEN 100 * fraud_transactions / total_transactions > 2 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS risk_level
    FROM silver_per_run
    WHERE event_time >= coalesce(run_time, TIMESTAMP '2024-01-30 18:30') - INTERVAL 7 DAY
    GROUP BY run_time, location
),
zscores AS (
    SELECT *,
        CASE WHEN user_id IS NOT NULL AND min(amount) OVER same_user < max(amount) OVER same_user
            THEN (x - avg(x) OVER same_user) / stddev_samp(x) OVER same_user
            ELSE 0
        END AS z_score,
        abs(z_score) > 3 AS is_outlier
    FROM (SELECT *, ln(1 + amount::DOUBLE) AS x FROM silver WHERE event_time >= TIMESTAMP '2023-12-31')
    WINDOW same_user AS (PARTITION BY user_id)
),
statements AS (
    SELECT *,
        coalesce(
            query_text ILIKE '%credit_card%' OR query_text ILIKE '%name%' OR query_text ILIKE '%ip_address%', false
        ) AS touches_pii
    FROM query_history
)
