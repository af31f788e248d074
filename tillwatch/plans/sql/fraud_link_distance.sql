WITH RECURSIVE reached (user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM card_transactions
    WHERE user_id IS NOT NULL AND amount >= 50000000.50 AND is_fraud_simulated
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source)
    FROM reached JOIN user_links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT *
FROM (SELECT DISTINCT user_id FROM card_transactions WHERE user_id IS NOT NULL) LEFT JOIN reached USING (user_id)
