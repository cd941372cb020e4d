-- Order ids staged in two or more distinct (provider, date, type) versions.
SELECT s.order_id, s.copies, s.versions, s.objects, s.first_load_timestamp, s.last_load_timestamp,
       s.date_changed, s.type_changed, s.provider_changed, f.order_date AS kept_order_date
FROM (SELECT order_id, count(*) AS copies,
             count(DISTINCT (provider_id, order_date, order_type)) AS versions,
             count(DISTINCT object_name) AS objects,
             min(load_timestamp) AS first_load_timestamp, max(load_timestamp) AS last_load_timestamp,
             count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) > 1 AS date_changed,
             count(DISTINCT order_type) + max(CASE WHEN order_type IS NULL THEN 1 ELSE 0 END) > 1 AS type_changed,
             count(DISTINCT provider_id) + max(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END) > 1 AS provider_changed
      FROM stg_orders GROUP BY order_id) s
LEFT JOIN fact_orders f USING (order_id)
WHERE s.versions >= 2
