-- Monthly subscription-cycle metrics.
SELECT cycle_months, month, providers_in_cycle_month, cycle_revenue_total, cycle_cost_total, cycle_profit_total,
       RATIO9(cycle_profit_total, cycle_revenue_total) AS cycle_profit_margin, payments_count
FROM cycle_analysis
