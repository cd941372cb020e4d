-- Per provider and order month: the attributed cycle.
SELECT provider_id, month, order_id, cycle_months, orders FROM ord_month
