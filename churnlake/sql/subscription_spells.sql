-- Subscription spells: a new spell starts after the previous order's expected end plus 90 days.
WITH seq AS (
  SELECT provider_id, order_id, order_date, dw_load_timestamp, subscription_cycle_months AS cyc,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM fact_orders
),
flagged AS (
  SELECT *, CASE WHEN lag(e) OVER w IS NULL OR order_date > lag(e) OVER w + 90 THEN 1 ELSE 0 END AS opens
  FROM seq WINDOW w AS (PARTITION BY provider_id ORDER BY order_date, dw_load_timestamp, order_id)
),
numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY provider_id ORDER BY order_date, dw_load_timestamp, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
  FROM flagged
)
SELECT provider_id, spell_no, min(order_date) AS start_date,
       arg_max(order_date, (order_date, dw_load_timestamp, order_id)) AS last_order_date,
       count(*) AS orders,
       arg_max(cyc, (order_date, dw_load_timestamp, order_id)) AS last_cycle_months,
       arg_max(e, (order_date, dw_load_timestamp, order_id)) AS expected_end,
       arg_max(e, (order_date, dw_load_timestamp, order_id)) + 90 < DATE '2026-06-30' AS lapsed
FROM numbered GROUP BY provider_id, spell_no
