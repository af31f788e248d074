SELECT is_fraud, count(*) AS outlier_count FROM zscores WHERE is_outlier GROUP BY is_fraud
