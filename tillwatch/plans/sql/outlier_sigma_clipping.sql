WITH RECURSIVE passes AS (
    SELECT row_id, transaction_id, user_id, amount, 1 AS removed_in_round, z_score, x FROM zscores
    UNION ALL
    SELECT * REPLACE (
        removed_in_round + 1 AS removed_in_round,
        CASE WHEN min(amount) OVER same_user < max(amount) OVER same_user
            THEN (x - avg(x) OVER same_user) / stddev_samp(x) OVER same_user
            ELSE 0
        END AS z_score
    )
    FROM (FROM passes QUALIFY max(abs(z_score)) OVER () > 3)
    WHERE abs(z_score) <= 3
    WINDOW same_user AS (PARTITION BY user_id)
    QUALIFY user_id IS NOT NULL
)
SELECT * EXCLUDE (x) FROM passes WHERE abs(z_score) > 3
