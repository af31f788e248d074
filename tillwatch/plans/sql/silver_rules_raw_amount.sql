WITH raw AS (
    SELECT row_id, transaction_id, amount, amount > 50000000 AS is_fraud,
        CASE WHEN amount > 50000000 THEN 95 WHEN amount > 10000000 THEN 70 WHEN amount > 5000000 THEN 40 ELSE 10
        END::DECIMAL(5, 2) AS risk_score,
        CASE
            WHEN location IN ('Jakarta', 'Surabaya') THEN 'HIGH'
            WHEN location IN ('Bandung', 'Medan') THEN 'MEDIUM'
            ELSE 'LOW'
        END AS location_risk_level
    FROM card_transactions
    WHERE amount IS NOT NULL
)
SELECT raw.*,
    coalesce(raw.is_fraud <> silver.is_fraud OR raw.risk_score <> silver.risk_score, true) AS differs_from_silver
FROM raw LEFT JOIN silver USING (row_id)
