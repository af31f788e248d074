WITH taken AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
last_hours AS (
    SELECT own.row_id, count(*) AS count_last_hour, sum(past.amount) AS amount_last_hour
    FROM taken AS own JOIN taken AS past USING (user_id)
    WHERE past.event_time BETWEEN own.event_time - INTERVAL 1 HOUR AND own.event_time
        AND (past.event_time < own.event_time OR past.row_id <= own.row_id)
    GROUP BY own.row_id
)
SELECT row_id, user_id, event_time,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS seconds_since_previous,
    count_last_hour,
    amount_last_hour,
    coalesce(device_id <> '', false)
        AND row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_time, row_id) = 1 AS is_new_device,
    coalesce(location <> lag(location) OVER in_order, false) AS location_changed
FROM taken JOIN last_hours USING (row_id)
WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, row_id)
