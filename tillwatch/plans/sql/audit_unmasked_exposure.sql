SELECT user_name,
    count(*) FILTER (is_unmasked) AS unmasked_queries,
    count(*) FILTER (NOT is_unmasked) AS masked_queries,
    coalesce(sum(rows_produced) FILTER (is_unmasked), 0)::BIGINT AS unmasked_rows,
    min(start_time) FILTER (is_unmasked) AS first_unmasked,
    max(start_time) FILTER (is_unmasked) AS last_unmasked,
    unmasked_queries > 0 AND masked_queries > 0 AS mixes_duties
FROM (SELECT *, coalesce(role_name IN ('DATA_AUDITOR', 'ACCOUNTADMIN'), false) AS is_unmasked FROM statements)
WHERE touches_pii AND execution_status = 'SUCCESS'
GROUP BY user_name
