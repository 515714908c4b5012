-- Per audience, each sale and campaign row once.
WITH s AS (SELECT *, row_number() OVER () AS sid FROM sales),
c AS (SELECT *, row_number() OVER () AS cid FROM clean_campaigns),
m AS (
  SELECT s.sid, s.AMOUNT, CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE,
         CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS, c.cid, c.CAMPAIGN_ID, c.CAMPAIGN_NAME,
         c.CAMPAIGN_TYPE, c.TARGET_AUDIENCE, c.REGION, c.BUDGET, c.CONVERSION_RATE
  FROM s JOIN c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
),
sold AS (
  SELECT TARGET_AUDIENCE, sum(EX(AMOUNT)) AS revenue FROM (SELECT DISTINCT TARGET_AUDIENCE, sid, AMOUNT FROM m) GROUP BY TARGET_AUDIENCE
), rows_ AS (
  SELECT TARGET_AUDIENCE, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS conversion
  FROM (SELECT DISTINCT TARGET_AUDIENCE, cid, CAMPAIGN_ID, BUDGET, CONVERSION_RATE FROM m) GROUP BY TARGET_AUDIENCE
)
SELECT r.TARGET_AUDIENCE, r.NB_CAMPAGNES, R2(s.revenue) AS TOTAL_VENTES, r.conversion AS AVG_CONVERSION, R2DIV((s.revenue - r.budget) * 100, r.budget) AS ROI_PCT
FROM rows_ r LEFT JOIN sold s ON r.TARGET_AUDIENCE IS NOT DISTINCT FROM s.TARGET_AUDIENCE
ORDER BY TOTAL_VENTES DESC NULLS LAST, TARGET_AUDIENCE
