-- Each month's revenue change by new, returning, growing, shrinking and lost providers.
WITH pm AS (
  SELECT provider_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, coalesce(sum(total_amount), 0) AS rev
  FROM fact_payments GROUP BY 1, 2
),
firsts AS (SELECT provider_id, min(month) AS first_month FROM pm GROUP BY 1),
pairs AS (
  SELECT a.provider_id, a.month, a.rev AS now, b.rev AS old
  FROM pm a LEFT JOIN pm b ON b.provider_id = a.provider_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  UNION ALL
  SELECT b.provider_id, CAST(b.month + INTERVAL 1 MONTH AS DATE), NULL, b.rev
  FROM pm b WHERE NOT EXISTS (
    SELECT 1 FROM pm a WHERE a.provider_id = b.provider_id AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE))
)
SELECT month,
       coalesce(sum(old), 0) AS opening_revenue,
       coalesce(sum(now) FILTER (old IS NULL AND month = first_month), 0) AS new_revenue,
       coalesce(sum(now) FILTER (old IS NULL AND month > first_month), 0) AS returning_revenue,
       coalesce(sum(now - old) FILTER (now > old), 0) AS expansion_revenue,
       coalesce(sum(now - old) FILTER (now < old), 0) AS contraction_revenue,
       coalesce(-sum(old) FILTER (now IS NULL), 0) AS lost_revenue,
       coalesce(sum(now), 0) AS closing_revenue,
       count(*) FILTER (old IS NULL AND month = first_month) AS new_providers,
       count(*) FILTER (old IS NULL AND month > first_month) AS returning_providers,
       count(*) FILTER (now IS NULL) AS lost_providers
FROM pairs JOIN firsts USING (provider_id) GROUP BY month
