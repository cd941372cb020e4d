-- Object-at-a-time payment merge without de-duplicating the source.
SELECT payment_id, provider_id, payment_date, copay_amount, insurance_amount, total_amount,
       cost_amount, profit_amount, load_timestamp AS dw_load_timestamp
FROM (SELECT *, first_value(object_name) OVER (PARTITION BY payment_id ORDER BY load_timestamp, object_name) AS first_object
      FROM stg_payments WHERE payment_date IS NOT NULL)
WHERE object_name = first_object
