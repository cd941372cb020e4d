-- Original label and its status per dimension provider at 2025-09-30.
WITH lo AS (
  SELECT provider_id, order_date AS last_order_date, subscription_cycle_months AS last_cycle_months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
               ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
        FROM fact_orders WHERE order_date <= DATE '2025-09-30')
  WHERE rn = 1
),
st AS (
  SELECT d.provider_id, lo.last_order_date, lo.last_cycle_months, lo.e,
         CASE WHEN lo.provider_id IS NULL THEN 'no_order'
              WHEN lo.e + 90 > DATE '2025-09-30' THEN 'censored'
              WHEN EXISTS (SELECT 1 FROM fact_orders o WHERE o.provider_id = lo.provider_id
                           AND o.order_date > lo.e AND o.order_date <= lo.e + 90) THEN 'renewed'
              ELSE 'churned' END AS status
  FROM dim_providers d LEFT JOIN lo USING (provider_id)
)
SELECT provider_id, last_order_date, last_cycle_months, e AS expected_last_cycle_end_date, status,
       CAST(CASE status WHEN 'churned' THEN 1 WHEN 'renewed' THEN 0 END AS BIGINT) AS churn_label
FROM st
