SELECT * EXCLUDE (run_time), run_time AS updated_at FROM daily_per_run WHERE run_time = TIMESTAMP '2024-01-30 18:30'
