WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS reviews
    FROM outlier_reviews
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT row_id, transaction_id, user_id, amount, z_score::DECIMAL(10, 4) AS z_score,
    coalesce(reviews, 0) AS review_count, coalesce(is_reviewed, false) AS is_reviewed, reviewer, reviewed_at, notes
FROM zscores LEFT JOIN latest USING (transaction_id)
WHERE is_outlier
