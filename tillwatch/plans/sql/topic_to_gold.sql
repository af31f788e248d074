SELECT event_time::DATE AS summary_date,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
    sum(amount) AS total_amount,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    count(DISTINCT user_id) AS unique_users_affected
FROM first_deliveries
GROUP BY summary_date
