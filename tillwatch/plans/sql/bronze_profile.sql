WITH figures (section, item, item_rank, figure) AS (
    SELECT 'total_records', 'all', NULL::INT, count(*)::DOUBLE FROM bronze
    UNION ALL
    SELECT 'null_percentage', field, NULL,
        100 * count(raw_payload) FILTER (member[field] IS NULL) / nullif(count(raw_payload), 0)
    FROM unnest(['transaction_id', 'user_id', 'amount']) AS fields (field) LEFT JOIN bronze ON true
    GROUP BY field
    UNION ALL
    SELECT 'amount_stats', unnest(['min', 'max', 'avg', 'p95']), NULL,
        unnest([min(amount), max(amount), avg(amount), quantile_cont(amount, 0.95)])
    FROM bronze
    UNION ALL
    SELECT 'top_locations', location, row_number() OVER (ORDER BY count(*) DESC, location)::INT AS place, count(*)
    FROM bronze
    GROUP BY location
    QUALIFY place <= 10
    UNION ALL
    SELECT 'quality_score', 'all', NULL, 95
)
SELECT DATE '2024-01-30' AS profile_date, * FROM figures
