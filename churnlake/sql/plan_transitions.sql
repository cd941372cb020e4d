-- Cycle transitions between consecutive orders of a provider.
SELECT from_cycle, to_cycle, count(*) AS transitions, count(DISTINCT provider_id) AS providers
FROM (SELECT provider_id, subscription_cycle_months AS to_cycle,
             lag(subscription_cycle_months) OVER (PARTITION BY provider_id
                 ORDER BY order_date, dw_load_timestamp, order_id) AS from_cycle,
             row_number() OVER (PARTITION BY provider_id ORDER BY order_date, dw_load_timestamp, order_id) AS n
      FROM fact_orders)
WHERE n > 1
GROUP BY 1, 2
