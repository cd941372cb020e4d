-- Latest order on or before 2025-09-30 per provider, with its expected cycle end.
SELECT provider_id, order_id AS last_order_id, order_date AS last_order_date,
       subscription_cycle_months AS last_cycle_months,
       CAST(order_date + to_months(CAST(subscription_cycle_months AS INTEGER)) AS DATE) AS expected_last_cycle_end_date,
       (DATE '2025-09-30' - order_date) AS days_since_last_order
FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
             ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
      FROM fact_orders WHERE order_date <= DATE '2025-09-30')
WHERE rn = 1
