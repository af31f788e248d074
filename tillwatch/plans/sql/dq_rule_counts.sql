SELECT rule, count(*) FILTER (verdict) AS passed, count(*) FILTER (NOT verdict) AS failed
FROM unnest(['is_complete', 'is_accurate', 'is_consistent', 'is_timely', 'is_valid']) AS rules (rule)
LEFT JOIN (UNPIVOT quality_verdicts ON * EXCLUDE (row_id) INTO NAME rule VALUE verdict) USING (rule)
GROUP BY rule
