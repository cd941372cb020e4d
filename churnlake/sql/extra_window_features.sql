-- 30, 60 and 180-day payment features at 2025-09-30.
SELECT provider_id, window_days, revenue, profit, payments, RATIO9(profit, revenue) AS margin
FROM (SELECT provider_id, window_days,
             CAST(coalesce(sum(total_amount) FILTER (WHERE payment_date >= DATE '2025-09-30' - (window_days - 1)), 0) AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(sum(profit_amount) FILTER (WHERE payment_date >= DATE '2025-09-30' - (window_days - 1)), 0) AS DECIMAL(28,2)) AS profit,
             count(*) FILTER (WHERE payment_date >= DATE '2025-09-30' - (window_days - 1)) AS payments
      FROM fact_payments CROSS JOIN (SELECT CAST(unnest([30, 60, 180]) AS INTEGER) AS window_days)
      WHERE payment_date <= DATE '2025-09-30'
      GROUP BY provider_id, window_days)
