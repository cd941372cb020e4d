-- Providers on a 3-month current cycle.
SELECT provider_id, current_cycle_months, days_since_last_order, days_since_last_payment, revenue_total,
       total_cost_to_serve, profit_total, payments_count, orders_count
FROM segmentation WHERE current_cycle_months IS NOT DISTINCT FROM 3
