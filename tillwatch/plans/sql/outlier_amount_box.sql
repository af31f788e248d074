WITH quartiles AS (
    SELECT is_outlier,
        quantile_cont(amount::DECIMAL(20, 4), 0.25) AS low,
        quantile_cont(amount::DECIMAL(20, 4), 0.50) AS middle,
        quantile_cont(amount::DECIMAL(20, 4), 0.75) AS high
    FROM zscores
    GROUP BY is_outlier
)
SELECT is_outlier, count(*) AS row_count, min(amount) AS min_amount,
    low::DOUBLE AS q1, middle::DOUBLE AS median, high::DOUBLE AS q3, max(amount) AS max_amount,
    min(amount) FILTER (is_inside) AS lower_whisker,
    max(amount) FILTER (is_inside) AS upper_whisker,
    count(*) FILTER (NOT is_inside) AS beyond_whiskers
FROM (
    SELECT *, amount BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS is_inside
    FROM zscores JOIN quartiles USING (is_outlier)
)
GROUP BY ALL
