-- Per audience, each campaign row and each matching sale counted once.
WITH rows_ AS (
  SELECT TARGET_AUDIENCE, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget, sum(EX(REACH)) AS reach_sum,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS AVG_CONVERSION_PCT,
         R0DIV(sum(EX(REACH)), count(REACH)) AS AVG_REACH
  FROM clean_campaigns GROUP BY TARGET_AUDIENCE
), matched AS (
  SELECT DISTINCT c.TARGET_AUDIENCE, s.rid, s.AMOUNT
  FROM (SELECT *, row_number() OVER () AS rid FROM sales) s
  JOIN clean_campaigns c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
), sold AS (
  SELECT TARGET_AUDIENCE, count(*) AS n, sum(EX(AMOUNT)) AS revenue FROM matched GROUP BY TARGET_AUDIENCE
)
SELECT r.TARGET_AUDIENCE,
       r.NB_CAMPAGNES,
       r.AVG_CONVERSION_PCT,
       r.AVG_REACH,
       coalesce(s.n, 0) AS NB_TRANSACTIONS,
       R2(s.revenue) AS TOTAL_CA,
       R2DIV(s.revenue, r.budget) AS RATIO_CA_BUDGET
FROM rows_ r LEFT JOIN sold s ON r.TARGET_AUDIENCE IS NOT DISTINCT FROM s.TARGET_AUDIENCE
ORDER BY TOTAL_CA DESC NULLS LAST, TARGET_AUDIENCE
