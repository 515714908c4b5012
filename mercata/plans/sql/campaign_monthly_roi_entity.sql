-- Monthly ROI with each sale and each matched campaign row counted once per month.
WITH s AS (
  SELECT *, CAST(year(TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(TRANSACTION_DATE) AS BIGINT) AS MOIS
  FROM sales
), c AS (SELECT *, row_number() OVER () AS cid FROM clean_campaigns),
months AS (
  SELECT ANNEE, MOIS, count(*) AS NB_TRANSACTIONS, sum(EX(AMOUNT)) AS revenue FROM s GROUP BY ANNEE, MOIS
), matched AS (
  SELECT DISTINCT s.ANNEE, s.MOIS, c.cid, c.CAMPAIGN_ID, c.BUDGET
  FROM s JOIN c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
), spend AS (
  SELECT ANNEE, MOIS, count(DISTINCT CAMPAIGN_ID) AS active, sum(EX(BUDGET)) AS budget FROM matched GROUP BY ANNEE, MOIS
)
SELECT m.ANNEE, m.MOIS, coalesce(p.active, 0) AS NB_CAMPAGNES_ACTIVES, R2(p.budget) AS TOTAL_BUDGET,
       m.NB_TRANSACTIONS, R2(m.revenue) AS TOTAL_CA, R2DIV((m.revenue - p.budget) * 100, p.budget) AS ROI_PCT
FROM months m LEFT JOIN spend p ON m.ANNEE IS NOT DISTINCT FROM p.ANNEE AND m.MOIS IS NOT DISTINCT FROM p.MOIS
ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
