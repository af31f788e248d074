WITH hours AS (SELECT * FROM hourly_per_run WHERE run_time IS NULL)
SELECT own.hour_start, own.total_transactions, own.fraud_transactions,
    avg(coalesce(earlier.fraud_transactions, 0)) AS baseline_mean,
    stddev_samp(coalesce(earlier.fraud_transactions, 0)) AS baseline_stddev,
    baseline_stddev > 0 AND round((own.fraud_transactions - baseline_mean) / baseline_stddev, 6) > 3 AS is_spike
FROM (SELECT *, unnest(range(1, 25)) AS back FROM hours) AS own
LEFT JOIN hours AS earlier ON earlier.hour_start = own.hour_start - to_hours(back)
GROUP BY own.hour_start, own.total_transactions, own.fraud_transactions
