-- Per region, each campaign row and each matching sale counted once.
WITH rows_ AS (
  SELECT REGION, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget, sum(EX(REACH)) AS reach_sum,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS AVG_CONVERSION_PCT,
         R0DIV(sum(EX(REACH)), count(REACH)) AS AVG_REACH
  FROM clean_campaigns GROUP BY REGION
), matched AS (
  SELECT DISTINCT c.REGION, s.rid, s.AMOUNT
  FROM (SELECT *, row_number() OVER () AS rid FROM sales) s
  JOIN clean_campaigns c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
), sold AS (
  SELECT REGION, count(*) AS n, sum(EX(AMOUNT)) AS revenue FROM matched GROUP BY REGION
)
SELECT r.REGION,
       r.NB_CAMPAGNES,
       R2(r.budget) AS TOTAL_BUDGET,
       R0(r.reach_sum) AS TOTAL_REACH,
       r.AVG_CONVERSION_PCT,
       coalesce(s.n, 0) AS NB_TRANSACTIONS,
       R2(s.revenue) AS TOTAL_CA,
       R2DIV(s.revenue, r.budget) AS RATIO_CA_BUDGET
FROM rows_ r LEFT JOIN sold s ON r.REGION IS NOT DISTINCT FROM s.REGION
ORDER BY TOTAL_BUDGET DESC NULLS LAST, REGION
