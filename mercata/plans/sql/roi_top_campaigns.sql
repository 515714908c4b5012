-- The ten campaigns with the best ROI, each budget counted once.
SELECT CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, R2(CAMPAIGN_BUDGET) AS BUDGET,
       R2(sum(EX(AMOUNT))) AS TOTAL_VENTES, R2DIV(sum(EX(CAMPAIGN_CONVERSION_RATE) * 100), count(CAMPAIGN_CONVERSION_RATE)) AS CONVERSION_PCT,
       R2DIV((sum(EX(AMOUNT)) - EX(CAMPAIGN_BUDGET)) * 100, EX(CAMPAIGN_BUDGET)) AS ROI_PCT
FROM (SELECT * FROM sales_mart WHERE IS_CAMPAIGN) m
GROUP BY CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, CAMPAIGN_BUDGET
ORDER BY ROI_PCT DESC NULLS LAST, CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET,
         TOTAL_VENTES, CONVERSION_PCT
LIMIT 10
