-- 180-day order features at 2025-09-30 of providers ordering on or before it.
SELECT provider_id,
       count(*) FILTER (WHERE order_date >= DATE '2025-09-30' - 179) AS total_orders,
       count(DISTINCT order_type) FILTER (WHERE order_date >= DATE '2025-09-30' - 179) AS distinct_order_types
FROM fact_orders WHERE order_date <= DATE '2025-09-30' GROUP BY provider_id
