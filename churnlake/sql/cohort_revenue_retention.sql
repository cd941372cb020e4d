-- Revenue kept by each first-order cohort k months later.
WITH cohorts AS (
  SELECT provider_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
  FROM fact_orders GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
paid AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, f.payment_date) AS INTEGER) AS months_since,
         count(DISTINCT f.provider_id) AS paying_providers, CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS revenue_total
  FROM fact_payments f JOIN cohorts c USING (provider_id)
  WHERE f.payment_date >= c.cohort_month GROUP BY 1, 2
),
based AS (
  SELECT p.*, s.cohort_size, b.revenue_total AS base_revenue
  FROM paid p JOIN sizes s USING (cohort_month)
  LEFT JOIN paid b ON b.cohort_month = p.cohort_month AND b.months_since = 0
)
SELECT cohort_month, months_since, cohort_size, paying_providers, revenue_total, base_revenue,
       RATIO9(revenue_total, base_revenue) AS revenue_retention
FROM based
