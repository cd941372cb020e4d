-- Staging and warehouse layers rebuilt in DuckDB from the landed tables
-- (feed_objects, payment_feed, order_feed), as an independent statement of the
-- routing, whole-file validation, staging and insert-only merge rules.
objects AS (
  SELECT object_name,
         CASE WHEN contains(lower(object_name), 'payments') THEN 'payments'
              WHEN contains(lower(object_name), 'orders') THEN 'orders' END AS entity,
         arg_min(arrival_id, (arrived_at, arrival_id)) AS first_arrival_id,
         CAST(min(arrived_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS load_timestamp,
         count(*) AS notifications,
         count(DISTINCT generation) AS generations
  FROM feed_objects
  WHERE object_name IS NOT NULL AND object_name <> ''
  GROUP BY object_name
),
pay_chk AS (
  SELECT *,
         corrupt_record IS NOT NULL AS fc,
         (payment_id IS NULL OR payment_id = '' OR provider_id IS NULL OR provider_id = '') AS mk,
         NOT coalesce(regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(payment_date, '%Y-%m-%d') IS NOT NULL, false) AS bd,
         list_bool_or([a IS NOT NULL AND NOT coalesce(
              regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?')
              AND abs(round(TRY_CAST(regexp_extract(a, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2)) < 1e16,
              false)
            for a in [copay_amount, insurance_amount, total_amount, cost_amount, profit_amount]]) AS ba
  FROM payment_feed
),
ord_chk AS (
  SELECT *,
         corrupt_record IS NOT NULL AS fc,
         (provider_id IS NULL OR provider_id = '' OR order_id IS NULL OR order_id = '') AS mk,
         NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) AS bd,
         false AS ba
  FROM order_feed
),
p_stats AS (
  SELECT object_name, count(*) AS p_rows, count(*) FILTER (WHERE fc OR mk OR bd OR ba) AS p_bad,
         bool_or(fc) AS p_fc, bool_or(mk) AS p_mk, bool_or(bd) AS p_bd, bool_or(ba) AS p_ba
  FROM pay_chk GROUP BY object_name
),
o_stats AS (
  SELECT object_name, count(*) AS o_rows, count(*) FILTER (WHERE fc OR mk OR bd) AS o_bad,
         bool_or(fc) AS o_fc, bool_or(mk) AS o_mk, bool_or(bd) AS o_bd
  FROM ord_chk GROUP BY object_name
),
verdict_base AS (
  SELECT o.*, coalesce(p.p_rows, 0) AS p_rows, coalesce(p.p_bad, 0) AS p_bad,
         coalesce(q.o_rows, 0) AS o_rows, coalesce(q.o_bad, 0) AS o_bad,
         coalesce(p.p_fc, false) AS p_fc, coalesce(p.p_mk, false) AS p_mk,
         coalesce(p.p_bd, false) AS p_bd, coalesce(p.p_ba, false) AS p_ba,
         coalesce(q.o_fc, false) AS o_fc, coalesce(q.o_mk, false) AS o_mk, coalesce(q.o_bd, false) AS o_bd
  FROM objects o LEFT JOIN p_stats p USING (object_name) LEFT JOIN o_stats q USING (object_name)
),
verdict_reason AS (
  SELECT *,
         CASE WHEN entity = 'payments' THEN
                CASE WHEN p_fc OR o_rows > 0 THEN 'field_count' WHEN p_mk THEN 'missing_key'
                     WHEN p_bd THEN 'bad_date' WHEN p_ba THEN 'bad_amount' END
              WHEN entity = 'orders' THEN
                CASE WHEN o_fc OR p_rows > 0 THEN 'field_count' WHEN o_mk THEN 'missing_key'
                     WHEN o_bd THEN 'bad_date' END
         END AS reason,
         CAST(p_rows + o_rows AS BIGINT) AS rows,
         CAST(CASE WHEN entity = 'payments' THEN p_bad + o_rows
                   WHEN entity = 'orders' THEN o_bad + p_rows ELSE 0 END AS BIGINT) AS bad_rows
  FROM verdict_base
),
verdicts AS (
  SELECT *,
         CASE WHEN entity IS NULL THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected'
              WHEN rows = 0 THEN 'empty' ELSE 'loaded' END AS status,
         CAST(CASE WHEN entity IS NOT NULL AND reason IS NULL AND rows > 0 THEN
                CASE WHEN entity = 'payments' THEN p_rows ELSE o_rows END ELSE 0 END AS BIGINT) AS staged_rows
  FROM verdict_reason
),
stg_payments AS (
  SELECT f.payment_id, f.provider_id, CAST(try_strptime(f.payment_date, '%Y-%m-%d') AS DATE) AS payment_date,
         CAST(round(TRY_CAST(regexp_extract(f.copay_amount, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS copay_amount,
         CAST(round(TRY_CAST(regexp_extract(f.insurance_amount, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS insurance_amount,
         CAST(round(TRY_CAST(regexp_extract(f.total_amount, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS total_amount,
         CAST(round(TRY_CAST(regexp_extract(f.cost_amount, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS cost_amount,
         CAST(round(TRY_CAST(regexp_extract(f.profit_amount, '^-?[0-9]+(\.[0-9]{1,3})?', 0) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS profit_amount,
         v.load_timestamp, f.object_name
  FROM payment_feed f JOIN verdicts v USING (object_name)
  WHERE v.entity = 'payments' AND v.status = 'loaded'
),
stg_orders AS (
  SELECT f.provider_id, f.order_id, CAST(try_strptime(f.order_date, '%Y-%m-%d') AS DATE) AS order_date,
         f.order_type,
         CAST(CASE WHEN contains(f.order_type, '3m') THEN 3 WHEN contains(f.order_type, '6m') THEN 6
                   WHEN contains(f.order_type, '9m') THEN 9 ELSE 0 END AS BIGINT) AS subscription_cycle_months,
         v.load_timestamp, f.object_name
  FROM order_feed f JOIN verdicts v USING (object_name)
  WHERE v.entity = 'orders' AND v.status = 'loaded'
),
dim_providers AS (
  SELECT provider_id, min(load_timestamp) AS dw_load_timestamp
  FROM (SELECT provider_id, load_timestamp FROM stg_payments
        UNION ALL SELECT provider_id, load_timestamp FROM stg_orders)
  GROUP BY provider_id
),
fact_payments AS (
  SELECT payment_id, provider_id, payment_date, copay_amount, insurance_amount, total_amount,
         cost_amount, profit_amount, load_timestamp AS dw_load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY load_timestamp,
               provider_id NULLS FIRST, payment_date NULLS FIRST, total_amount NULLS FIRST,
               cost_amount NULLS FIRST, profit_amount NULLS FIRST, copay_amount NULLS FIRST,
               insurance_amount NULLS FIRST) AS rn
        FROM stg_payments WHERE payment_date IS NOT NULL)
  WHERE rn = 1
),
fact_orders AS (
  SELECT order_id, provider_id, order_date, order_type, subscription_cycle_months,
         load_timestamp AS dw_load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp,
               provider_id NULLS FIRST, order_date NULLS FIRST, order_type NULLS FIRST) AS rn
        FROM stg_orders WHERE order_date IS NOT NULL)
  WHERE rn = 1
),
latest_order AS (
  SELECT provider_id, order_id, order_date, order_type, subscription_cycle_months
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id
               ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn FROM fact_orders)
  WHERE rn = 1
),
pay_totals AS (
  SELECT provider_id, count(DISTINCT payment_id) AS payments_count,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_total,
         CAST(sum(cost_amount) AS DECIMAL(28,2)) AS cost_total,
         CAST(sum(profit_amount) AS DECIMAL(28,2)) AS profit_total,
         min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
  FROM fact_payments GROUP BY provider_id
),
ord_totals AS (
  SELECT provider_id, count(DISTINCT order_id) AS orders_count, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         list_sort(list(DISTINCT subscription_cycle_months)) AS distinct_cycle_types
  FROM fact_orders GROUP BY provider_id
),
segmentation AS (
  SELECT d.provider_id, p.revenue_total, p.cost_total AS total_cost_to_serve, p.profit_total,
         RATIO9(p.profit_total, p.revenue_total) AS profit_margin,
         p.payments_count,
         RATIO9(p.cost_total, p.revenue_total) AS cost_ratio,
         o.orders_count, o.distinct_cycle_types, o.first_order_date, o.last_order_date,
         (DATE '2026-06-30' - o.last_order_date) AS days_since_last_order,
         p.first_payment_date, p.last_payment_date,
         (DATE '2026-06-30' - p.last_payment_date) AS days_since_last_payment,
         l.subscription_cycle_months AS current_cycle_months
  FROM dim_providers d LEFT JOIN pay_totals p USING (provider_id) LEFT JOIN ord_totals o USING (provider_id)
       LEFT JOIN latest_order l USING (provider_id)
),
pay_month AS (
  SELECT provider_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
         sum(total_amount) AS revenue_total, sum(cost_amount) AS cost_total,
         sum(profit_amount) AS profit_total, count(DISTINCT payment_id) AS payments_count
  FROM fact_payments GROUP BY ALL
),
ord_month AS (
  SELECT provider_id, month, order_id, subscription_cycle_months AS cycle_months, orders
  FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month,
               count(*) OVER (PARTITION BY provider_id, date_trunc('month', order_date)) AS orders,
               row_number() OVER (PARTITION BY provider_id, date_trunc('month', order_date)
                                  ORDER BY order_date DESC, dw_load_timestamp DESC, order_id DESC) AS rn
        FROM fact_orders)
  WHERE rn = 1
),
cycle_analysis AS (
  SELECT o.cycle_months, p.month, count(DISTINCT p.provider_id) AS providers_in_cycle_month,
         CAST(sum(p.revenue_total) AS DECIMAL(28,2)) AS cycle_revenue_total,
         CAST(sum(p.cost_total) AS DECIMAL(28,2)) AS cycle_cost_total,
         CAST(sum(p.profit_total) AS DECIMAL(28,2)) AS cycle_profit_total,
         CAST(sum(p.payments_count) AS BIGINT) AS payments_count
  FROM ord_month o JOIN pay_month p ON p.provider_id = o.provider_id AND p.month = o.month
  WHERE o.cycle_months > 0
  GROUP BY o.cycle_months, p.month
)
