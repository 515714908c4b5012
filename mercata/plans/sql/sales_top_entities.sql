-- The ten entities with the highest revenue in the sales mart.
SELECT ENTITY, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES
FROM sales_mart GROUP BY ENTITY ORDER BY TOTAL_VENTES DESC NULLS LAST, ENTITY NULLS LAST LIMIT 10
