SELECT row_id, transaction_id, user_id, amount, event_time, location, is_fraud, z_score, is_outlier FROM zscores
