-- Unlabelled feature rows of every dimension provider at 2026-06-29.
WITH lo AS (
  SELECT provider_id, order_date AS last_order_date, subscription_cycle_months AS last_cycle_months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
               ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
        FROM fact_orders WHERE order_date <= DATE '2026-06-29')
  WHERE rn = 1
),
p90 AS (
  SELECT provider_id, sum(total_amount) AS rev, sum(profit_amount) AS prof, count(profit_amount) AS pn, count(*) AS n
  FROM fact_payments WHERE payment_date BETWEEN DATE '2026-06-29' - 89 AND DATE '2026-06-29' GROUP BY 1
),
o180 AS (
  SELECT provider_id, count(*) AS n, count(DISTINCT order_type) AS types
  FROM fact_orders WHERE order_date BETWEEN DATE '2026-06-29' - 179 AND DATE '2026-06-29' GROUP BY 1
)
SELECT d.provider_id, DATE '2026-06-29' AS snapshot_date, l.last_order_date,
       (DATE '2026-06-29' - l.last_order_date) AS days_since_last_order,
       l.last_cycle_months, l.e AS expected_last_cycle_end_date,
       CAST(coalesce(p.rev, 0) AS DECIMAL(28,2)) AS total_revenue_last_90d,
       coalesce(RATIO9(p.prof, p.pn), CAST(0 AS DECIMAL(38,9))) AS avg_profit_last_90d,
       CAST(coalesce(p.n, 0) AS BIGINT) AS num_payments_last_90d,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders_last_180d,
       CAST(coalesce(o.types, 0) AS BIGINT) AS distinct_order_types_last_180d,
       TIMESTAMP '2026-07-01 00:00:00' AS feature_generation_timestamp
FROM dim_providers d LEFT JOIN lo l USING (provider_id)
LEFT JOIN p90 p USING (provider_id) LEFT JOIN o180 o USING (provider_id)
