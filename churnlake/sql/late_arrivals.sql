-- Lateness of warehouse rows per feed and business month.
SELECT entity, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ts AS DATE) - d > 30) AS late_rows,
       max(CAST(ts AS DATE) - d) AS max_lag_days, min(CAST(ts AS DATE) - d) AS min_lag_days
FROM (SELECT 'payments' AS entity, payment_date AS d, dw_load_timestamp AS ts FROM fact_payments
      UNION ALL SELECT 'orders', order_date, dw_load_timestamp FROM fact_orders)
GROUP BY 1, 2
