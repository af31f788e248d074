SELECT transaction_id, user_id, member['name'] AS name, member['credit_card'] AS credit_card,
    amount, location, event_time, member['device_id'] AS device_id, member['ip_address'] AS ip_address,
    member['merchant'] AS merchant, member['category'] AS category, is_fraud, fraud_reason,
    CASE WHEN amount >= 50000000.50 THEN 95 WHEN amount >= 10000000.50 THEN 70 WHEN amount >= 5000000.50 THEN 40 ELSE 10
    END::DECIMAL(5, 2) AS risk_score,
    CASE
        WHEN location IN ('Jakarta', 'Surabaya') THEN 'HIGH'
        WHEN location IN ('Bandung', 'Medan') THEN 'MEDIUM'
        ELSE 'LOW'
    END AS location_risk_level,
    hour(event_time)::INT AS hour_of_day,
    dayofweek(event_time)::INT AS day_of_week,
    ingestion_timestamp AS bronze_ingestion_time,
    90::DECIMAL(5, 2) AS data_quality_score
FROM first_deliveries
