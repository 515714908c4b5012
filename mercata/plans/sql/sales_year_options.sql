-- Years of the sales mart.
SELECT DISTINCT ANNEE FROM sales_mart ORDER BY ANNEE NULLS LAST
