-- Campaign spend, revenue, conversion and ROI per type.
SELECT CAMPAIGN_TYPE, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, R2(sum(EX(CAMPAIGN_BUDGET))) AS TOTAL_BUDGET,
       R2(sum(EX(AMOUNT))) AS TOTAL_VENTES, R2DIV(sum(EX(CAMPAIGN_CONVERSION_RATE) * 100), count(CAMPAIGN_CONVERSION_RATE)) AS AVG_CONVERSION, R2DIV((sum(EX(AMOUNT)) - sum(EX(CAMPAIGN_BUDGET))) * 100, sum(EX(CAMPAIGN_BUDGET))) AS ROI_PCT
FROM (SELECT * FROM sales_mart WHERE IS_CAMPAIGN) m GROUP BY CAMPAIGN_TYPE ORDER BY ROI_PCT DESC NULLS LAST, CAMPAIGN_TYPE
