-- Rows of accepted payment objects as staged.
SELECT * FROM stg_payments
