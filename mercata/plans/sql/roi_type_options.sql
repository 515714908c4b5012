-- Campaign types of the sales mart.
SELECT DISTINCT CAMPAIGN_TYPE FROM sales_mart WHERE CAMPAIGN_TYPE IS NOT NULL ORDER BY CAMPAIGN_TYPE
