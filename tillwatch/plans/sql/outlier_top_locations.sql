SELECT row_number() OVER (ORDER BY count(*) DESC, location)::INT AS location_rank, location, count(*) AS outlier_count
FROM zscores
WHERE is_outlier AND location IS NOT NULL
GROUP BY location
QUALIFY location_rank <= 10
