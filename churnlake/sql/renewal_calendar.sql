-- Providers whose current cycle ends in each month at 2025-09-30.
WITH lo AS (
  SELECT provider_id, subscription_cycle_months AS last_cycle_months,
         CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
               ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
        FROM fact_orders WHERE order_date <= DATE '2025-09-30')
  WHERE rn = 1
)
SELECT CAST(date_trunc('month', e) AS DATE) AS due_month, last_cycle_months, count(*) AS providers,
       count(*) FILTER (WHERE e < DATE '2025-09-30') AS overdue
FROM lo GROUP BY 1, 2
