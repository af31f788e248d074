SELECT event_time::DATE AS summary_date,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    sum(amount) AS total_amount,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    count(DISTINCT user_id) AS unique_users_affected,
    max(loaded_at) AS updated_at
FROM (
    SELECT event_time, is_fraud, amount, user_id, TIMESTAMP '2024-01-30 12:00' AS loaded_at FROM silver
    UNION ALL
    SELECT event_time, is_fraud, amount, user_id, TIMESTAMP '2024-01-30 18:30'
    FROM first_deliveries ANTI JOIN silver USING (transaction_id)
)
WHERE event_time IS NOT NULL
GROUP BY summary_date
