-- Payment ids staged in two or more distinct versions.
SELECT s.payment_id, s.copies, s.versions, s.objects, s.first_load_timestamp, s.last_load_timestamp,
       s.date_changed, s.total_changed, f.total_amount AS kept_total_amount
FROM (SELECT payment_id, count(*) AS copies,
             count(DISTINCT (provider_id, payment_date, copay_amount, insurance_amount, total_amount,
                             cost_amount, profit_amount)) AS versions,
             count(DISTINCT object_name) AS objects,
             min(load_timestamp) AS first_load_timestamp, max(load_timestamp) AS last_load_timestamp,
             count(DISTINCT payment_date) > 1 AS date_changed,
             count(DISTINCT total_amount) + max(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) > 1 AS total_changed
      FROM stg_payments GROUP BY payment_id) s
LEFT JOIN fact_payments f USING (payment_id)
WHERE s.versions >= 2
