-- Rows of each table from files that arrived before 2026-07-01, from later ones, and in all.
WITH loads AS (
  SELECT 'stg_payments' AS table_name, load_timestamp AS loaded FROM stg_payments
  UNION ALL SELECT 'stg_orders', load_timestamp FROM stg_orders
  UNION ALL SELECT 'dim_providers', dw_load_timestamp FROM dim_providers
  UNION ALL SELECT 'fact_payments', dw_load_timestamp FROM fact_payments
  UNION ALL SELECT 'fact_orders', dw_load_timestamp FROM fact_orders
)
SELECT table_name, count(*) FILTER (loaded < TIMESTAMP '2026-07-01') AS rows_before,
       count(*) - count(*) FILTER (loaded < TIMESTAMP '2026-07-01') AS rows_added, count(*) AS rows_after
FROM loads GROUP BY 1
