-- The payment fact, first version per payment id.
SELECT * FROM fact_payments
