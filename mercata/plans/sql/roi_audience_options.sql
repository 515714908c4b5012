-- Audiences of the sales mart.
SELECT DISTINCT TARGET_AUDIENCE FROM sales_mart WHERE TARGET_AUDIENCE IS NOT NULL ORDER BY TARGET_AUDIENCE
