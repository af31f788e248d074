SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(location) = 0, 'location', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(hour_of_day) = 0, 'hour_of_day', NULL)
    ), ''), 'total') AS grouped_by,
    location, category, hour_of_day,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    (round(10000 * fraud_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS fraud_rate,
    sum(amount) AS total_amount,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    count(DISTINCT user_id) AS unique_users
FROM silver
GROUP BY CUBE (location, category, hour_of_day)
HAVING count(*) > 0
