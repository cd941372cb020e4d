-- Object-at-a-time order merge without de-duplicating the source.
SELECT order_id, provider_id, order_date, order_type, subscription_cycle_months, load_timestamp AS dw_load_timestamp
FROM (SELECT *, first_value(object_name) OVER (PARTITION BY order_id ORDER BY load_timestamp, object_name) AS first_object
      FROM stg_orders WHERE order_date IS NOT NULL)
WHERE object_name = first_object
