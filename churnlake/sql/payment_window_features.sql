-- 90-day payment features at 2025-09-30 of providers paying on or before it.
SELECT provider_id, total_revenue, RATIO9(prof, pn) AS avg_profit, num_payments
FROM (SELECT provider_id,
             CAST(coalesce(sum(total_amount) FILTER (WHERE payment_date >= DATE '2025-09-30' - 89), 0) AS DECIMAL(28,2)) AS total_revenue,
             sum(profit_amount) FILTER (WHERE payment_date >= DATE '2025-09-30' - 89) AS prof,
             count(profit_amount) FILTER (WHERE payment_date >= DATE '2025-09-30' - 89) AS pn,
             count(*) FILTER (WHERE payment_date >= DATE '2025-09-30' - 89) AS num_payments
      FROM fact_payments WHERE payment_date <= DATE '2025-09-30' GROUP BY provider_id)
