SELECT * EXCLUDE (run_time), run_time AS last_updated
FROM locations_per_run
QUALIFY run_time = max(run_time) OVER (PARTITION BY location)
