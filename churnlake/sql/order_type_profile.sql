-- Distinct order type texts with their cycle mapping.
SELECT order_type,
       CAST(CASE WHEN contains(order_type, '3m') THEN 3 WHEN contains(order_type, '6m') THEN 6
                 WHEN contains(order_type, '9m') THEN 9 ELSE 0 END AS BIGINT) AS subscription_cycle_months,
       count(*) AS orders, count(DISTINCT provider_id) AS providers,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders GROUP BY order_type
