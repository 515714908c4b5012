-- The ten campaigns with the best ROI, each of their sales once.
WITH s AS (SELECT *, row_number() OVER () AS sid FROM sales),
c AS (SELECT *, row_number() OVER () AS cid FROM clean_campaigns),
m AS (
  SELECT s.sid, s.AMOUNT, CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE,
         CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS, c.cid, c.CAMPAIGN_ID, c.CAMPAIGN_NAME,
         c.CAMPAIGN_TYPE, c.TARGET_AUDIENCE, c.REGION, c.BUDGET, c.CONVERSION_RATE
  FROM s JOIN c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
),
sold AS (
  SELECT CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET, sum(EX(AMOUNT)) AS revenue FROM (SELECT DISTINCT CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET, sid, AMOUNT FROM m) GROUP BY CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET
), rows_ AS (
  SELECT CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS conversion
  FROM (SELECT DISTINCT CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET, cid, CAMPAIGN_ID, BUDGET, CONVERSION_RATE FROM m) GROUP BY CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET
)
SELECT r.CAMPAIGN_ID, r.CAMPAIGN_NAME, r.CAMPAIGN_TYPE, r.TARGET_AUDIENCE, r.REGION, R2(r.BUDGET) AS BUDGET, R2(s.revenue) AS TOTAL_VENTES, r.conversion AS CONVERSION_PCT, R2DIV((s.revenue - EX(r.BUDGET)) * 100, EX(r.BUDGET)) AS ROI_PCT
FROM rows_ r LEFT JOIN sold s ON r.CAMPAIGN_ID IS NOT DISTINCT FROM s.CAMPAIGN_ID AND r.CAMPAIGN_NAME IS NOT DISTINCT FROM s.CAMPAIGN_NAME AND r.CAMPAIGN_TYPE IS NOT DISTINCT FROM s.CAMPAIGN_TYPE AND r.TARGET_AUDIENCE IS NOT DISTINCT FROM s.TARGET_AUDIENCE AND r.REGION IS NOT DISTINCT FROM s.REGION AND r.BUDGET IS NOT DISTINCT FROM s.BUDGET
ORDER BY ROI_PCT DESC NULLS LAST, CAMPAIGN_ID, CAMPAIGN_NAME, CAMPAIGN_TYPE, TARGET_AUDIENCE, REGION, BUDGET, TOTAL_VENTES, CONVERSION_PCT
LIMIT 10
