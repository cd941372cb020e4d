-- Violations of the declared keys.
SELECT 'stg_payments' AS table_name, 'duplicate_key' AS check_name,
       (SELECT count(*) FROM (SELECT payment_id FROM stg_payments GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'stg_orders', 'duplicate_key', (SELECT count(*) FROM (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_providers', 'duplicate_key', (SELECT count(*) FROM (SELECT provider_id FROM dim_providers GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_payments', 'duplicate_key', (SELECT count(*) FROM (SELECT payment_id FROM fact_payments GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_orders', 'duplicate_key', (SELECT count(*) FROM (SELECT order_id FROM fact_orders GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_payments', 'orphan_provider', (SELECT count(*) FROM fact_payments WHERE provider_id NOT IN (SELECT provider_id FROM dim_providers))
UNION ALL SELECT 'fact_orders', 'orphan_provider', (SELECT count(*) FROM fact_orders WHERE provider_id NOT IN (SELECT provider_id FROM dim_providers))
UNION ALL SELECT 'dim_providers', 'no_orders', (SELECT count(*) FROM dim_providers WHERE provider_id NOT IN (SELECT provider_id FROM fact_orders))
UNION ALL SELECT 'dim_providers', 'no_payments', (SELECT count(*) FROM dim_providers WHERE provider_id NOT IN (SELECT provider_id FROM fact_payments))
