SELECT 'DATA_AUDITOR' AS role_name, row_id, name, credit_card, ip_address, location
FROM (FROM silver ORDER BY transaction_id, row_id LIMIT 10)
UNION ALL
SELECT 'FRAUD_ANALYST', row_id, name, credit_card, ip_address, location
FROM (FROM masked_silver ORDER BY transaction_id, row_id LIMIT 10)
