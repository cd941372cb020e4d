-- Lifetime order totals per provider.
SELECT provider_id, orders_count, first_order_date, last_order_date, distinct_cycle_types FROM ord_totals
