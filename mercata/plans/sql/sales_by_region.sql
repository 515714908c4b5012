-- Mart rows and revenue per region.
SELECT REGION, count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES
FROM sales_mart GROUP BY REGION ORDER BY TOTAL_VENTES DESC NULLS LAST, REGION
