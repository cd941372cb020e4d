-- Training rows at 2025-09-30 labelled by any order or payment after the expected end.
WITH lo AS (
  SELECT provider_id, order_date AS last_order_date, subscription_cycle_months AS last_cycle_months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
               ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
        FROM fact_orders WHERE order_date <= DATE '2025-09-30')
  WHERE rn = 1
),
events AS (SELECT provider_id, order_date AS d FROM fact_orders UNION ALL SELECT provider_id, payment_date FROM fact_payments),
lab AS (
  SELECT lo.*, CASE WHEN e + 90 > DATE '2025-09-30' THEN NULL
                    WHEN EXISTS (SELECT 1 FROM events v WHERE v.provider_id = lo.provider_id
                                 AND v.d > lo.e AND v.d <= lo.e + 90) THEN 0 ELSE 1 END AS churn_label
  FROM lo
),
p90 AS (
  SELECT provider_id, sum(total_amount) AS rev, sum(profit_amount) AS prof, count(profit_amount) AS pn, count(*) AS n
  FROM fact_payments WHERE payment_date BETWEEN DATE '2025-09-30' - 89 AND DATE '2025-09-30' GROUP BY 1
),
o180 AS (
  SELECT provider_id, count(*) AS n, count(DISTINCT order_type) AS types
  FROM fact_orders WHERE order_date BETWEEN DATE '2025-09-30' - 179 AND DATE '2025-09-30' GROUP BY 1
)
SELECT d.provider_id, DATE '2025-09-30' AS snapshot_date, CAST(l.churn_label AS BIGINT) AS churn_label,
       l.last_order_date, (DATE '2025-09-30' - l.last_order_date) AS days_since_last_order,
       l.last_cycle_months, l.e AS expected_last_cycle_end_date,
       CAST(coalesce(p.rev, 0) AS DECIMAL(28,2)) AS total_revenue_last_90d,
       coalesce(RATIO9(p.prof, p.pn), CAST(0 AS DECIMAL(38,9))) AS avg_profit_last_90d,
       CAST(coalesce(p.n, 0) AS BIGINT) AS num_payments_last_90d,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders_last_180d,
       CAST(coalesce(o.types, 0) AS BIGINT) AS distinct_order_types_last_180d,
       TIMESTAMP '2026-07-01 00:00:00' AS feature_generation_timestamp
FROM dim_providers d JOIN lab l USING (provider_id)
LEFT JOIN p90 p USING (provider_id) LEFT JOIN o180 o USING (provider_id)
WHERE l.churn_label IS NOT NULL 
