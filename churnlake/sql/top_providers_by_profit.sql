-- The 100 most profitable providers.
SELECT CAST(rank AS INTEGER) AS rank, provider_id, profit_total, revenue_total, profit_margin
FROM (SELECT *, row_number() OVER (ORDER BY profit_total DESC, provider_id) AS rank
      FROM segmentation WHERE profit_total IS NOT NULL)
WHERE rank <= 100
