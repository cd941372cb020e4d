-- Latest order per provider and its cycle.
SELECT provider_id, order_id, order_date AS last_order_date, order_type, subscription_cycle_months AS current_cycle_months
FROM latest_order
