-- Fact payments breaking total = copay + insurance or profit = total - cost.
SELECT payment_id, provider_id, payment_date, rule, expected, actual, CAST(actual - expected AS DECIMAL(28,2)) AS difference
FROM (
  SELECT payment_id, provider_id, payment_date, 'total' AS rule,
         CAST(copay_amount + insurance_amount AS DECIMAL(28,2)) AS expected, CAST(total_amount AS DECIMAL(28,2)) AS actual
  FROM fact_payments
  UNION ALL
  SELECT payment_id, provider_id, payment_date, 'profit',
         CAST(total_amount - cost_amount AS DECIMAL(28,2)), CAST(profit_amount AS DECIMAL(28,2))
  FROM fact_payments)
WHERE expected IS NOT NULL AND actual IS NOT NULL AND expected <> actual
