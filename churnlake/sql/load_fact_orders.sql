-- The order fact, first version per order id.
SELECT * FROM fact_orders
