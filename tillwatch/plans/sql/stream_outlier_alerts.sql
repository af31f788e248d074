WITH taken AS (SELECT *, ln(1 + amount::DOUBLE) AS x FROM silver)
SELECT own.row_id, own.transaction_id, user_id, own.amount, own.bronze_ingestion_time,
    count(*) AS history_rows,
    (any_value(own.x) - avg(past.x)) / stddev_samp(past.x) AS z_score
FROM taken AS own JOIN taken AS past USING (user_id)
WHERE (past.bronze_ingestion_time, past.row_id) < (own.bronze_ingestion_time, own.row_id)
    AND past.bronze_ingestion_time >= own.bronze_ingestion_time::DATE - INTERVAL 30 DAY
GROUP BY ALL
HAVING history_rows >= 10 AND min(past.amount) < max(past.amount) AND abs(z_score) > 3
