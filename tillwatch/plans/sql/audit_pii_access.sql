SELECT query_id, row_number() OVER (ORDER BY start_time DESC, query_id) AS recency_rank,
    user_name, role_name, query_text, start_time, rows_produced, execution_status
FROM statements
WHERE touches_pii AND start_time >= TIMESTAMP '2024-01-30 15:30'
