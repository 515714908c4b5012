-- Headline campaign figures over the campaign rows of the sales mart.
SELECT count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, R2(sum(EX(CAMPAIGN_BUDGET))) AS TOTAL_BUDGET,
       R2(sum(EX(AMOUNT))) AS TOTAL_VENTES, R2DIV(sum(EX(CAMPAIGN_CONVERSION_RATE) * 100), count(CAMPAIGN_CONVERSION_RATE)) AS AVG_CONVERSION, R2DIV((sum(EX(AMOUNT)) - sum(EX(CAMPAIGN_BUDGET))) * 100, sum(EX(CAMPAIGN_BUDGET))) AS ROI_GLOBAL
FROM (SELECT * FROM sales_mart WHERE IS_CAMPAIGN) m
