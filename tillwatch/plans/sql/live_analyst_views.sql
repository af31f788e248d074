WITH stored AS (
    SELECT *
    FROM (VALUES (1, TIMESTAMP '2024-01-20 23:55'), (2, TIMESTAMP '2024-01-30 18:30')) AS loads (load_number, load_time)
    JOIN silver ON load_number = 2 OR silver_processed_time <= load_time
),
days AS (
    SELECT load_number, event_date,
        (round(10000 * count(*) FILTER (is_fraud) / count(*)) / 100)::DECIMAL(5, 2) AS daily_fraud_rate
    FROM stored
    GROUP BY ALL
),
places AS (
    SELECT load_number, location, 100 * count(*) FILTER (is_fraud) / count(*) AS rate
    FROM stored
    WHERE event_time >= load_time - INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT load_number, row_id, '****-****-****-' || credit_card[-4:] AS credit_card, daily_fraud_rate,
    CASE
        WHEN rate > 10 THEN 'CRITICAL' WHEN rate > 5 THEN 'HIGH' WHEN rate > 2 THEN 'MEDIUM' WHEN rate >= 0 THEN 'LOW'
    END AS location_risk_trend
FROM stored
LEFT JOIN days USING (load_number, event_date)
ASOF LEFT JOIN places USING (location, load_number)
