SELECT ingestion_timestamp::DATE AS profile_date,
    count(*) AS total_records,
    count(DISTINCT transaction_id) AS unique_transaction_id,
    count(DISTINCT user_id) AS unique_user_id,
    count(DISTINCT location) AS unique_location,
    count(DISTINCT member['device_id']) AS unique_device_id,
    count(DISTINCT member['merchant']) AS unique_merchant,
    count(DISTINCT member['category']) AS unique_category,
    (round(10000 * count(*) FILTER (first_flag IS NULL) / count(*)) / 100)::DECIMAL(5, 2) AS quality_score
FROM (SELECT *, coalesce(transaction_id_flag, user_id_flag, amount_flag, timestamp_flag) AS first_flag FROM bronze)
GROUP BY profile_date
