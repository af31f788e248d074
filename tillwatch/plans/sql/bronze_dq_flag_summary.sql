SELECT amount_flag AS amount_issue, timestamp_flag AS timestamp_issue, count(*) AS row_count
FROM bronze
GROUP BY ALL
