WITH clock AS (SELECT max(silver_processed_time) AS last_updated FROM card_transactions)
SELECT location,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
    sum(amount) AS total_amount,
    CASE
        WHEN 100 * fraud_transactions / total_transactions > 10 THEN 'CRITICAL'
        WHEN 100 * fraud_transactions / total_transactions > 5 THEN 'HIGH'
        WHEN 100 * fraud_transactions / total_transactions > 2 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS risk_level,
    last_updated
FROM silver JOIN clock ON event_time >= last_updated - INTERVAL 7 DAY
GROUP BY location, last_updated
