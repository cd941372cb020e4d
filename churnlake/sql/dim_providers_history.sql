-- The subscription cycle that each provider was on, and from when to when.
WITH days AS (
  SELECT provider_id, order_date, subscription_cycle_months AS cycle FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY provider_id, order_date ORDER BY dw_load_timestamp DESC, order_id DESC) = 1
),
changes AS (
  SELECT * FROM days
  QUALIFY lag(cycle) OVER (PARTITION BY provider_id ORDER BY order_date) IS DISTINCT FROM cycle
)
SELECT d.provider_id, CAST(row_number() OVER w AS INTEGER) AS version, cycle AS cycle_months, order_date AS valid_from,
       lead(order_date) OVER w - 1 AS valid_to, lead(order_date) OVER w IS NULL AS is_current
FROM dim_providers d LEFT JOIN changes c USING (provider_id)
WINDOW w AS (PARTITION BY d.provider_id ORDER BY order_date)
