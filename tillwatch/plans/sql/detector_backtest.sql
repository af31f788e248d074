WITH verdicts AS (
    SELECT detector, is_fraud_simulated AS truth,
        CASE detector
            WHEN 'amount_50m' THEN amount >= 50000000.50
            WHEN 'amount_10m' THEN amount >= 10000000.50
            WHEN 'amount_5m' THEN amount >= 5000000.50
            WHEN 'high_risk_location' THEN coalesce(location IN ('Jakarta', 'Surabaya'), false)
            ELSE is_outlier
        END AS fires
    FROM unnest(['amount_50m', 'amount_10m', 'amount_5m', 'high_risk_location', 'outlier']) AS detectors (detector)
    LEFT JOIN zscores ON true
)
SELECT detector,
    count(*) FILTER (fires AND truth) AS true_positives,
    count(*) FILTER (fires AND NOT truth) AS false_positives,
    count(*) FILTER (NOT fires AND truth) AS false_negatives,
    count(*) FILTER (NOT fires AND NOT truth) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_value,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_value
FROM verdicts
GROUP BY detector
