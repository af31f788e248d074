SELECT summary_date, total_transactions, fraud_transactions, fraud_rate,
    (round(10000 * sum(fraud_transactions) OVER week / sum(total_transactions) OVER week) / 100)::DECIMAL(5, 2)
        AS fraud_rate_7d,
    (fraud_rate - max(fraud_rate) OVER week_before)::DECIMAL(5, 2) AS rate_change_7d,
    sum(fraud_amount) OVER (ORDER BY summary_date) AS cumulative_fraud_amount
FROM daily_per_run
WHERE run_time IS NULL
WINDOW week AS (ORDER BY summary_date RANGE INTERVAL 6 DAY PRECEDING),
    week_before AS (ORDER BY summary_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
