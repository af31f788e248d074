SELECT count(amount) AS amount_count,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.50) AS median,
    quantile_cont(amount, 0.75) AS p75,
    quantile_cont(amount, 0.90) AS p90,
    quantile_cont(amount, 0.95) AS p95,
    quantile_cont(amount, 0.99) AS p99,
    avg(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM bronze
