SELECT field,
    count(raw_payload) FILTER (member[field] IS NULL) AS null_rows,
    100 * null_rows / nullif(count(raw_payload), 0) AS null_pct
FROM unnest(['transaction_id', 'user_id', 'amount', 'location']) AS fields (field) LEFT JOIN bronze ON true
GROUP BY field
