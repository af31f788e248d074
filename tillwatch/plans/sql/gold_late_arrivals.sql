SELECT event_date AS summary_date,
    count(*) AS total_transactions,
    count(*) FILTER (is_missed) AS missed_transactions,
    count(*) FILTER (is_missed AND is_fraud) AS missed_fraud,
    coalesce(sum(amount) FILTER (is_missed), 0) AS missed_amount,
    (round(10000 * missed_transactions / total_transactions) / 100)::DECIMAL(5, 2) AS missed_pct,
    (max(silver_processed_time::DATE - event_date) FILTER (is_missed))::INT AS max_days_late
FROM (SELECT *, silver_processed_time > event_date + TIME '23:55' AS is_missed FROM silver)
WHERE event_time IS NOT NULL
GROUP BY event_date
