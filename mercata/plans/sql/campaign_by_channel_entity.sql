-- Per campaign type, each campaign row and each matching sale counted once.
WITH rows_ AS (
  SELECT CAMPAIGN_TYPE, count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES, sum(EX(BUDGET)) AS budget,
         R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS AVG_CONVERSION_PCT,
         R0DIV(sum(EX(REACH)), count(REACH)) AS AVG_REACH
  FROM clean_campaigns GROUP BY CAMPAIGN_TYPE
), matched AS (
  SELECT DISTINCT c.CAMPAIGN_TYPE, s.rid, s.AMOUNT
  FROM (SELECT *, row_number() OVER () AS rid FROM sales) s
  JOIN clean_campaigns c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
), sold AS (
  SELECT CAMPAIGN_TYPE, count(*) AS n, sum(EX(AMOUNT)) AS revenue FROM matched GROUP BY CAMPAIGN_TYPE
)
SELECT r.CAMPAIGN_TYPE, r.NB_CAMPAGNES, R2(r.budget) AS TOTAL_BUDGET, r.AVG_CONVERSION_PCT, r.AVG_REACH,
       coalesce(s.n, 0) AS NB_TRANSACTIONS, R2(s.revenue) AS TOTAL_CA, R2DIV(s.revenue, r.budget) AS RATIO_CA_BUDGET
FROM rows_ r LEFT JOIN sold s ON r.CAMPAIGN_TYPE IS NOT DISTINCT FROM s.CAMPAIGN_TYPE
ORDER BY RATIO_CA_BUDGET DESC NULLS LAST, CAMPAIGN_TYPE
