WITH span AS (
    SELECT min(z_score) - if(min(z_score) = max(z_score), 0.5, 0) AS low,
        if(min(z_score) = max(z_score), 1, max(z_score) - min(z_score)) / 50 AS width
    FROM zscores
    HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin_number, low + width * (bin - 1) AS lower_edge, low + width * bin AS upper_edge
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM span)
)
SELECT bins.*, count(z_score) AS row_count
FROM bins LEFT JOIN zscores
    ON (z_score >= lower_edge OR bin_number = 1) AND (z_score < upper_edge OR bin_number = 50)
GROUP BY ALL
