WITH features (name, place) AS (
    VALUES ('amount', 1), ('risk_score', 2), ('hour_of_day', 3), ('day_of_week', 4), ('is_fraud', 5)
),
points AS (
    SELECT [amount::DOUBLE, risk_score, hour_of_day, day_of_week, is_fraud::INT] AS point
    FROM silver
    WHERE event_time IS NOT NULL
)
SELECT a.name AS feature_a, b.name AS feature_b, count(point) AS row_count,
    nullif(corr(point[a.place], point[b.place]), 'NaN') AS correlation
FROM features AS a JOIN features AS b ON true LEFT JOIN points ON true
GROUP BY ALL
