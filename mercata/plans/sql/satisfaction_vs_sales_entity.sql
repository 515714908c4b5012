-- Yearly satisfaction beside the year's sales, each sale once.
WITH svc AS (
  SELECT CAST(year(INTERACTION_DATE) AS BIGINT) AS y, sum(EX(CUSTOMER_SATISFACTION)) AS ssum,
         count(CUSTOMER_SATISFACTION) AS sn
  FROM clean_service WHERE INTERACTION_DATE IS NOT NULL GROUP BY 1
), yearly AS (
  SELECT CAST(year(TRANSACTION_DATE) AS BIGINT) AS ANNEE, count(*) AS n, sum(EX(AMOUNT)) AS revenue
  FROM sales GROUP BY 1
)
SELECT y.ANNEE, R2DIV(v.ssum, v.sn) AS AVG_SATISFACTION, y.n AS NB_TRANSACTIONS, R2(y.revenue) AS TOTAL_VENTES
FROM yearly y LEFT JOIN svc v ON y.ANNEE = v.y
ORDER BY ANNEE NULLS LAST
