-- Sizes of the three warehouse tables.
SELECT 'dim_providers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_providers
UNION ALL SELECT 'fact_payments', CAST(count(*) AS BIGINT) FROM fact_payments
UNION ALL SELECT 'fact_orders', CAST(count(*) AS BIGINT) FROM fact_orders
