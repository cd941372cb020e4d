-- Monthly retention of first-order cohorts.
WITH cohorts AS (
  SELECT provider_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
  FROM fact_orders GROUP BY 1
),
activity AS (
  SELECT DISTINCT provider_id, CAST(date_trunc('month', d) AS DATE) AS month
  FROM (SELECT provider_id, order_date AS d FROM fact_orders UNION ALL SELECT provider_id, payment_date FROM fact_payments)
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS active_providers
  FROM activity a JOIN cohorts c USING (provider_id)
  WHERE a.month >= c.cohort_month GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_providers,
       RATIO9(a.active_providers, s.cohort_size) AS retention
FROM active a JOIN sizes s USING (cohort_month)
