SELECT date_trunc('hour', start_time) - to_hours(back) AS window_start,
    window_start + INTERVAL 3 HOUR AS window_end,
    role_name,
    count(*) AS pii_queries,
    count(DISTINCT user_name) AS unique_users,
    coalesce(sum(rows_produced), 0)::BIGINT AS rows_produced
FROM (SELECT *, unnest(range(3)) AS back FROM statements WHERE touches_pii)
GROUP BY window_start, role_name
