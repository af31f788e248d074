WITH weeks AS (
    SELECT DISTINCT event_date AS report_date, location,
        count(*) OVER week AS total_transactions,
        count(*) FILTER (is_fraud) OVER week AS fraud_transactions,
        (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
        sum(amount) OVER week AS total_amount,
        CASE
            WHEN 100 * fraud_transactions / total_transactions > 10 THEN 'CRITICAL'
            WHEN 100 * fraud_transactions / total_transactions > 5 THEN 'HIGH'
            WHEN 100 * fraud_transactions / total_transactions > 2 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS risk_level
    FROM silver
    WHERE event_time IS NOT NULL
    WINDOW week AS (PARTITION BY location ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT *, lag(risk_level) OVER (PARTITION BY location ORDER BY report_date) AS previous_risk_level FROM weeks
