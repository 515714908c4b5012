-- Regions of the sales mart.
SELECT DISTINCT REGION FROM sales_mart ORDER BY REGION NULLS LAST
