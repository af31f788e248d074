SELECT segment, count(*) AS amount_count,
    quantile_cont(amount::DOUBLE, 0.25) AS p25,
    quantile_cont(amount::DOUBLE, 0.50) AS median,
    quantile_cont(amount::DOUBLE, 0.75) AS p75,
    quantile_cont(amount::DOUBLE, 0.90) AS p90,
    quantile_cont(amount::DOUBLE, 0.95) AS p95,
    quantile_cont(amount::DOUBLE, 0.99) AS p99,
    avg(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM (SELECT amount, unnest(['all', if(is_fraud, 'fraud', 'normal')]) AS segment FROM silver)
GROUP BY segment
