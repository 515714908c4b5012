-- Per month, each sale and campaign row once.
WITH s AS (SELECT *, row_number() OVER () AS sid FROM sales),
c AS (SELECT *, row_number() OVER () AS cid FROM clean_campaigns),
m AS (
  SELECT s.sid, s.AMOUNT, CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE,
         CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS, c.cid, c.CAMPAIGN_ID, c.CAMPAIGN_NAME,
         c.CAMPAIGN_TYPE, c.TARGET_AUDIENCE, c.REGION, c.BUDGET, c.CONVERSION_RATE
  FROM s JOIN c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
),
sold AS (
  SELECT ANNEE, MOIS, sum(EX(AMOUNT)) AS revenue FROM (SELECT DISTINCT ANNEE, MOIS, sid, AMOUNT FROM m) GROUP BY ANNEE, MOIS
), rows_ AS (
  SELECT ANNEE, MOIS, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS conversion
  FROM (SELECT DISTINCT ANNEE, MOIS, cid, CAMPAIGN_ID, BUDGET, CONVERSION_RATE FROM m) GROUP BY ANNEE, MOIS
)
SELECT r.ANNEE, r.MOIS, R2(s.revenue) AS TOTAL_VENTES, R2(r.budget) AS TOTAL_BUDGET, R2DIV((s.revenue - r.budget) * 100, r.budget) AS ROI_PCT, CASE WHEN r.ANNEE IS NOT NULL AND r.MOIS IS NOT NULL THEN CAST(r.ANNEE AS VARCHAR) || '-' || lpad(CAST(r.MOIS AS VARCHAR), 2, '0') END AS PERIODE
FROM rows_ r LEFT JOIN sold s ON r.ANNEE IS NOT DISTINCT FROM s.ANNEE AND r.MOIS IS NOT DISTINCT FROM s.MOIS
ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
