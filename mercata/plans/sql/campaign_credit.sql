-- Each sale shared equally among the campaigns that match it.
WITH numbered AS (
  SELECT row_number() OVER () AS rid, * FROM sales
), matched AS (
  SELECT DISTINCT c.CAMPAIGN_ID, s.rid, s.AMOUNT
  FROM numbered s JOIN clean_campaigns c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
), shared AS (
  SELECT *, CAST(AMOUNT AS DOUBLE) / count(*) OVER (PARTITION BY rid) AS share FROM matched
), credit AS (
  SELECT CAMPAIGN_ID, count(*) AS n, CAST(sum(EX(AMOUNT)) AS DOUBLE) AS total, sum(share) AS credit FROM shared GROUP BY CAMPAIGN_ID
), budgets AS (
  SELECT CAMPAIGN_ID, CAST(sum(EX(BUDGET)) AS DOUBLE) AS BUDGET FROM (SELECT DISTINCT * FROM clean_campaigns) GROUP BY CAMPAIGN_ID
)
SELECT b.CAMPAIGN_ID, b.BUDGET, coalesce(n, 0) AS NB_TRANSACTIONS, total AS TOTAL_CA, credit AS CA_CREDITE,
       (credit - b.BUDGET) / b.BUDGET * 100 AS ROI_PCT
FROM budgets b LEFT JOIN credit c ON c.CAMPAIGN_ID = b.CAMPAIGN_ID
