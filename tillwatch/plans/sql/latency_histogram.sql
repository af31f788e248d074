WITH span AS (
    SELECT min(latency_ms) - if(min(latency_ms) = max(latency_ms), 0.5, 0) AS low,
        greatest(max(latency_ms) - min(latency_ms), 1) AS width
    FROM write_pairs
    HAVING count(*) > 0
)
SELECT bin::INT AS bin_number,
    low + width * (bin - 1) / 30 AS lower_edge,
    low + width * bin / 30 AS upper_edge,
    count(latency_ms) AS pair_count
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM span)
LEFT JOIN write_pairs
    ON 30 * (latency_ms - low) >= width * (bin - 1) AND (30 * (latency_ms - low) < width * bin OR bin = 30)
GROUP BY ALL
