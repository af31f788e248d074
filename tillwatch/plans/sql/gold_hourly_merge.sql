SELECT * EXCLUDE (run_time)
FROM hourly_per_run
QUALIFY run_time = max(run_time) OVER (PARTITION BY hour_start)
