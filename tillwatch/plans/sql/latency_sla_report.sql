SELECT count(*) AS pair_count,
    avg(latency_ms) AS avg_ms,
    min(latency_ms) AS min_ms,
    quantile_cont(latency_ms, 0.25) AS q1_ms,
    quantile_cont(latency_ms, 0.50) AS median_ms,
    quantile_cont(latency_ms, 0.75) AS q3_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms,
    max(latency_ms) AS max_ms,
    CASE WHEN p95_ms < 2000 THEN 'PASSED' WHEN p95_ms >= 2000 THEN 'FAILED' END AS sla_status
FROM write_pairs
