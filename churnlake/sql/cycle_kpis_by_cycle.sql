-- Cycle KPIs per cycle length.
SELECT cycle_months, providers_in_cycle_month, cycle_revenue_total, cycle_cost_total, cycle_profit_total, payments_count,
       RATIO9(cycle_profit_total, cycle_revenue_total) AS cycle_profit_margin
FROM (SELECT cycle_months,
             CAST(sum(providers_in_cycle_month) AS BIGINT) AS providers_in_cycle_month,
             CAST(sum(cycle_revenue_total) AS DECIMAL(38,2)) AS cycle_revenue_total,
             CAST(sum(cycle_cost_total) AS DECIMAL(38,2)) AS cycle_cost_total,
             CAST(sum(cycle_profit_total) AS DECIMAL(38,2)) AS cycle_profit_total,
             CAST(sum(payments_count) AS BIGINT) AS payments_count
      FROM cycle_analysis GROUP BY ALL)
