SELECT * EXCLUDE (run_time) FROM hourly_per_run WHERE run_time = TIMESTAMP '2024-01-30 18:30'
