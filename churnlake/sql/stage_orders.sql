-- Rows of accepted order objects as staged.
SELECT * FROM stg_orders
