SELECT * EXCLUDE (run_time), run_time AS updated_at
FROM daily_per_run
QUALIFY run_time = max(run_time) OVER (PARTITION BY summary_date)
