-- Regions of the promotion mart.
SELECT DISTINCT REGION FROM promotion_mart ORDER BY REGION NULLS LAST
