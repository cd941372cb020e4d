-- Account profitability and recency report (as_of 2026-06-30).
SELECT * FROM segmentation
