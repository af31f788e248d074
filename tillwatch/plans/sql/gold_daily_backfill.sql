SELECT * EXCLUDE (run_time) FROM daily_per_run WHERE run_time IS NULL
