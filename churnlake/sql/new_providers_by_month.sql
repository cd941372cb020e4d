-- Providers first active in each month.
SELECT CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS new_providers,
       count(*) FILTER (WHERE first_order = first_day) AS via_order,
       count(*) FILTER (WHERE first_order IS NULL) AS payments_only
FROM (SELECT provider_id, least(min_p, min_o) AS first_day, min_o AS first_order
      FROM (SELECT provider_id, min(payment_date) AS min_p FROM fact_payments GROUP BY 1) p
      FULL JOIN (SELECT provider_id, min(order_date) AS min_o FROM fact_orders GROUP BY 1) o USING (provider_id))
GROUP BY 1
