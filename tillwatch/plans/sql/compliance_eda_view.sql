SELECT row_id, transaction_id, amount, silver.location, event_time, is_fraud, risk_score, location_risk_level,
    hour_of_day, day_of_week, daily.fraud_rate AS daily_fraud_rate, places.risk_level AS location_risk_trend
FROM silver
LEFT JOIN daily_per_run AS daily ON daily.run_time IS NULL AND summary_date = event_date
LEFT JOIN locations_per_run AS places ON places.run_time IS NULL AND places.location = silver.location
