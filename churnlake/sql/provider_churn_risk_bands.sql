-- Providers at 2026-06-29 in bands by days past their expected cycle end.
WITH lo AS (
  SELECT provider_id, subscription_cycle_months AS months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM fact_orders WHERE order_date <= DATE '2026-06-29'
  QUALIFY row_number() OVER (PARTITION BY provider_id
                             ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) = 1
),
p90 AS (
  SELECT provider_id, sum(total_amount) AS rev FROM fact_payments
  WHERE payment_date BETWEEN DATE '2026-06-29' - 89 AND DATE '2026-06-29' GROUP BY 1
)
SELECT d.provider_id, DATE '2026-06-29' AS snapshot_date, months AS last_cycle_months,
       e AS expected_last_cycle_end_date, DATE '2026-06-29' - e AS days_past_end,
       CASE WHEN e IS NULL THEN 'no_order' WHEN DATE '2026-06-29' - e <= 0 THEN 'not_due'
            WHEN DATE '2026-06-29' - e <= 30 THEN '1-30' WHEN DATE '2026-06-29' - e <= 60 THEN '31-60'
            WHEN DATE '2026-06-29' - e < 90 THEN '61-89' ELSE 'churned' END AS risk_band,
       coalesce(rev, 0) AS total_revenue_last_90d
FROM dim_providers d LEFT JOIN lo USING (provider_id) LEFT JOIN p90 USING (provider_id)
