SELECT * EXCLUDE (run_time), rank() OVER (ORDER BY fraud_transactions / total_transactions DESC)::INT AS risk_rank
FROM locations_per_run
WHERE run_time IS NULL
