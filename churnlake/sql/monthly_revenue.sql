-- Company-wide monthly revenue.
SELECT month, revenue_total, cost_total, profit_total, RATIO9(profit_total, revenue_total) AS profit_margin,
       payments_count, providers
FROM (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
             CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_total,
             CAST(sum(cost_amount) AS DECIMAL(28,2)) AS cost_total,
             CAST(sum(profit_amount) AS DECIMAL(28,2)) AS profit_total,
             count(DISTINCT payment_id) AS payments_count, count(DISTINCT provider_id) AS providers
      FROM fact_payments GROUP BY 1)
