WITH RECURSIVE rings (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM card_transactions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(rings.ring_id)
    FROM rings
    JOIN user_links USING (user_id)
    JOIN recurring.rings AS known ON known.user_id = neighbour AND rings.ring_id < known.ring_id
    GROUP BY neighbour
),
frauds AS (SELECT user_id, count(*) AS frauds FROM silver WHERE is_fraud GROUP BY user_id)
SELECT user_id, ring_id,
    count(*) OVER (PARTITION BY ring_id) AS ring_users,
    coalesce(sum(frauds) OVER (PARTITION BY ring_id), 0)::BIGINT AS ring_fraud_transactions
FROM rings LEFT JOIN frauds USING (user_id)
