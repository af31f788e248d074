SELECT query_id, s.user_name, s.role_name, start_time,
    CASE
        WHEN count(grant_id) = 0 THEN 'NEVER_GRANTED'
        WHEN min(granted_at) > start_time THEN 'NOT_YET_GRANTED'
        ELSE 'REVOKED'
    END AS violation,
    touches_pii
FROM statements AS s LEFT JOIN role_members USING (user_name, role_name)
WHERE s.user_name IS NOT NULL AND s.role_name IS NOT NULL
GROUP BY query_id, s.user_name, s.role_name, start_time, touches_pii
HAVING count(*) FILTER (granted_at <= start_time AND (revoked_at IS NULL OR revoked_at > start_time)) = 0
