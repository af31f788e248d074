SELECT row_number() OVER (ORDER BY ingestion_timestamp DESC, transaction_id, silver_processed_time)::INT
    AS recency_rank, *
FROM write_pairs
QUALIFY recency_rank <= 1000
