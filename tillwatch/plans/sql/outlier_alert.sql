SELECT row_number() OVER (ORDER BY amount DESC, row_id)::INT AS priority,
    row_id, transaction_id, user_id, amount, z_score,
    count(*) OVER () AS outlier_count,
    (round(10000 * outlier_count / (SELECT count(*) FROM zscores)) / 100)::DECIMAL(5, 2) AS outlier_pct
FROM zscores
WHERE is_outlier
QUALIFY priority <= 5 AND outlier_count > 5
