WITH personal AS (
    SELECT unnest(['name', 'credit_card', 'ip_address']) AS column_name,
        unnest([silver.name, silver.credit_card, silver.ip_address]) AS stored,
        unnest([masked.name, masked.credit_card, masked.ip_address]) AS mask
    FROM silver JOIN masked_silver AS masked USING (row_id)
),
readers AS (
    SELECT DISTINCT role_name, unnest(['name', 'credit_card', 'ip_address']) AS column_name,
        role_name IN ('DATA_AUDITOR', 'ACCOUNTADMIN') AS is_privileged
    FROM role_members
)
SELECT role_name, column_name, is_privileged,
    count(*) FILTER (stored <> '') AS checked_values,
    count(*) FILTER (stored <> '' AND contains(if(is_privileged, stored, mask), stored)) AS exposed_values
FROM readers LEFT JOIN personal USING (column_name)
GROUP BY ALL
