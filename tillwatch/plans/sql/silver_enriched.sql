SELECT row_id, transaction_id, user_id, amount, location, event_time,
    is_fraud, fraud_reason, risk_score, location_risk_level, hour_of_day, day_of_week
FROM silver
