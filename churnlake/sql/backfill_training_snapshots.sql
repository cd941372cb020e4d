-- Original-label training rows for every distinct planned training (snapshot, window).
WITH snaps AS (
  SELECT DISTINCT snapshot_date AS s, CAST(churn_window_days AS INTEGER) AS w
  FROM snapshot_plan WHERE purpose = 'train'
),
lo AS (
  SELECT provider_id, s, w, order_date AS last_order_date, subscription_cycle_months AS last_cycle_months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM (SELECT o.*, n.s, n.w, row_number() OVER (PARTITION BY o.provider_id, n.s, n.w
               ORDER BY o.order_date DESC, o.dw_load_timestamp DESC, o.order_id DESC) AS rn
        FROM fact_orders o JOIN snaps n ON o.order_date <= n.s)
  WHERE rn = 1
),
lab AS (
  SELECT lo.*, CASE WHEN e + w > s THEN NULL
                    WHEN EXISTS (SELECT 1 FROM fact_orders v WHERE v.provider_id = lo.provider_id
                                 AND v.order_date > lo.e AND v.order_date <= lo.e + lo.w) THEN 0 ELSE 1 END AS churn_label
  FROM lo
),
p90 AS (
  SELECT p.provider_id, n.s, sum(total_amount) AS rev, sum(profit_amount) AS prof, count(profit_amount) AS pn, count(*) AS n
  FROM fact_payments p JOIN (SELECT DISTINCT s FROM snaps) n ON p.payment_date BETWEEN n.s - 89 AND n.s GROUP BY 1, 2
),
o180 AS (
  SELECT o.provider_id, n.s, count(*) AS n, count(DISTINCT order_type) AS types
  FROM fact_orders o JOIN (SELECT DISTINCT s FROM snaps) n ON o.order_date BETWEEN n.s - 179 AND n.s GROUP BY 1, 2
)
SELECT d.provider_id, l.s AS snapshot_date, CAST(l.churn_label AS BIGINT) AS churn_label,
       l.last_order_date, (l.s - l.last_order_date) AS days_since_last_order,
       l.last_cycle_months, l.e AS expected_last_cycle_end_date,
       CAST(coalesce(p.rev, 0) AS DECIMAL(28,2)) AS total_revenue_last_90d,
       coalesce(RATIO9(p.prof, p.pn), CAST(0 AS DECIMAL(38,9))) AS avg_profit_last_90d,
       CAST(coalesce(p.n, 0) AS BIGINT) AS num_payments_last_90d,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders_last_180d,
       CAST(coalesce(o.types, 0) AS BIGINT) AS distinct_order_types_last_180d,
       TIMESTAMP '2026-07-01 00:00:00' AS feature_generation_timestamp,
       l.w AS churn_window_days
FROM dim_providers d JOIN lab l USING (provider_id)
LEFT JOIN p90 p ON p.provider_id = l.provider_id AND p.s = l.s
LEFT JOIN o180 o ON o.provider_id = l.provider_id AND o.s = l.s
WHERE l.churn_label IS NOT NULL
