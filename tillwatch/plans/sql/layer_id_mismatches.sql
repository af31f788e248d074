SELECT transaction_id, coalesce(b.copies, 0) AS bronze_rows, coalesce(s.copies, 0) AS silver_rows,
    CASE
        WHEN bronze_rows = 0 THEN 'NOT_IN_BRONZE'
        WHEN silver_rows = 0 THEN 'NOT_IN_SILVER'
        WHEN silver_rows > 1 THEN 'DUPLICATED'
    END AS status
FROM (SELECT transaction_id, count(*) AS copies FROM bronze GROUP BY ALL) AS b
FULL JOIN (SELECT transaction_id, count(*) AS copies FROM silver_writes GROUP BY ALL) AS s USING (transaction_id)
WHERE transaction_id IS NOT NULL AND status IS NOT NULL
