SELECT * EXCLUDE (run_time) FROM hourly_per_run WHERE run_time IS NULL
