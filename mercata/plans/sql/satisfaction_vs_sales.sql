-- Every sale crossed with every clean interaction of its year.
WITH svc AS (
  SELECT *, CAST(year(INTERACTION_DATE) AS BIGINT) AS y FROM clean_service
)
SELECT CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE,
       R2DIV(sum(EX(v.CUSTOMER_SATISFACTION)), count(v.CUSTOMER_SATISFACTION)) AS AVG_SATISFACTION,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES
FROM sales s LEFT JOIN svc v ON year(s.TRANSACTION_DATE) = v.y
GROUP BY 1
ORDER BY ANNEE NULLS LAST
