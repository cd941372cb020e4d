-- Per provider and month: money and payments.
SELECT provider_id, month, CAST(revenue_total AS DECIMAL(28,2)) AS revenue_total,
       CAST(cost_total AS DECIMAL(28,2)) AS cost_total, CAST(profit_total AS DECIMAL(28,2)) AS profit_total,
       payments_count
FROM pay_month
