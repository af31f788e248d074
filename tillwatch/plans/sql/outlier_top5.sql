SELECT row_number() OVER (ORDER BY amount DESC, row_id)::INT AS priority,
    row_id, transaction_id, user_id, amount, z_score
FROM zscores
WHERE is_outlier
QUALIFY priority <= 5
