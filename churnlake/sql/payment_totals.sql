-- Lifetime payment totals per provider.
SELECT provider_id, payments_count, revenue_total, cost_total, profit_total, first_payment_date, last_payment_date
FROM pay_totals
