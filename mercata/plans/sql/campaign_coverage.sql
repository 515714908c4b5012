-- Sales mart rows with and without a campaign.
SELECT IS_CAMPAIGN, count(*) AS NB_TRANSACTIONS,
       R2DIV(count(*) * 100, sum(count(*)) OVER ()) AS PCT
FROM sales_mart GROUP BY IS_CAMPAIGN ORDER BY IS_CAMPAIGN DESC
