-- Per provider and active month.
SELECT coalesce(p.provider_id, o.provider_id) AS provider_id, coalesce(p.month, o.month) AS month,
       CAST(coalesce(p.payments_count, 0) AS BIGINT) AS payments_count,
       CAST(p.revenue_total AS DECIMAL(28,2)) AS revenue_total,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders_count, o.cycle_months
FROM pay_month p FULL JOIN ord_month o ON p.provider_id = o.provider_id AND p.month = o.month
