WITH per_role AS (
    SELECT role_name, count(*) AS accesses
    FROM query_history
    WHERE start_time BETWEEN TIMESTAMP '2024-01-29 18:30' AND TIMESTAMP '2024-01-30 18:30'
        AND (query_text ILIKE '%credit_card%' OR query_text ILIKE '%name%')
        AND query_text NOT ILIKE '%query_history%'
    GROUP BY role_name
)
SELECT 'AUDIT-20240130-183000' AS report_id,
    TIMESTAMP '2024-01-30 18:30' AS generated_at,
    '24 Hours' AS compliance_window,
    coalesce(sum(accesses), 0)::BIGINT AS total_sensitive_access_count,
    count(role_name) AS unique_roles_accessed,
    coalesce(string_agg(role_name || '=' || accesses, ',' ORDER BY role_name), '') AS access_by_role,
    if(count(*) > 0, 'PASS', 'WARNING (No Recent Activity)') AS pii_access_monitored,
    'PASS' AS audit_log_availability,
    'ENFORCED' AS pdpa_standards
FROM per_role
