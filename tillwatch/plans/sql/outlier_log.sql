SELECT row_id, transaction_id, user_id, amount, z_score::DECIMAL(10, 4) AS z_score,
    TIMESTAMP '2024-01-30 18:30' AS detection_timestamp, false AS is_reviewed, NULL::VARCHAR AS notes
FROM zscores
WHERE is_outlier
