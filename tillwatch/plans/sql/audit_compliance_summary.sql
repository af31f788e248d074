SELECT start_time::DATE AS audit_date, role_name,
    count(*) AS total_sensitive_queries,
    count(DISTINCT user_name) AS unique_data_consumers
FROM query_history
WHERE start_time >= TIMESTAMP '2024-01-23' AND query_text ILIKE '%fraud_db%'
GROUP BY ALL
