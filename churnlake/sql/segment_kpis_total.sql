-- Segment KPIs as one grand total.
SELECT providers, revenue_total, total_cost_to_serve, profit_total, payments_count, orders_count,
       RATIO9(profit_total, revenue_total) AS profit_margin
FROM (SELECT count(*) AS providers,
             CAST(sum(revenue_total) AS DECIMAL(38,2)) AS revenue_total,
             CAST(sum(total_cost_to_serve) AS DECIMAL(38,2)) AS total_cost_to_serve,
             CAST(sum(profit_total) AS DECIMAL(38,2)) AS profit_total,
             CAST(sum(payments_count) AS BIGINT) AS payments_count,
             CAST(sum(orders_count) AS BIGINT) AS orders_count
      FROM segmentation)
