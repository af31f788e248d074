SELECT row_number() OVER (ORDER BY count(*) DESC, location)::INT AS location_rank, location,
    count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM bronze
GROUP BY location
QUALIFY location_rank <= 10
