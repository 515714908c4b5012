-- Top 20 campaigns by return on investment of the sales in their region and period.
SELECT c.CAMPAIGN_ID, c.CAMPAIGN_NAME, c.CAMPAIGN_TYPE, c.PRODUCT_CATEGORY, c.REGION, c.TARGET_AUDIENCE,
       R2(c.BUDGET) AS BUDGET, c.REACH, R2(EX(c.CONVERSION_RATE) * 100) AS CONVERSION_PCT,
       count(s.TRANSACTION_ID) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS CA_GENERE,
       R2DIV((sum(EX(s.AMOUNT)) - EX(c.BUDGET)) * 100, EX(c.BUDGET)) AS ROI_PCT,
       CASE WHEN CAST(c.REACH AS DECIMAL(18,4)) * CAST(c.CONVERSION_RATE AS DECIMAL(18,8)) > 0
            THEN R2DIV(EX(c.BUDGET), CAST(c.REACH AS DECIMAL(18,4)) * CAST(c.CONVERSION_RATE AS DECIMAL(18,8)))
       END AS COST_PER_ACQUISITION
FROM clean_campaigns c
LEFT JOIN sales s
  ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
GROUP BY c.CAMPAIGN_ID, c.CAMPAIGN_NAME, c.CAMPAIGN_TYPE, c.PRODUCT_CATEGORY, c.REGION, c.TARGET_AUDIENCE,
         c.BUDGET, c.REACH, c.CONVERSION_RATE
ORDER BY ROI_PCT DESC NULLS LAST, CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, PRODUCT_CATEGORY, REGION,
         TARGET_AUDIENCE, BUDGET, REACH, CONVERSION_PCT, NB_TRANSACTIONS, CA_GENERE, COST_PER_ACQUISITION
LIMIT 20
