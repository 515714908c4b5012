-- Store capacity per region and type, with the region's sales per unit of it.
SELECT REGION, STORE_TYPE, count(DISTINCT STORE_ID) AS NB_MAGASINS, R2(sum(EX(SQUARE_FOOTAGE))) AS TOTAL_SURFACE, R2(sum(EX(EMPLOYEE_COUNT))) AS TOTAL_EMPLOYES,
       (SELECT R2DIV((SELECT sum(EX(AMOUNT)) FROM sales x WHERE x.REGION = s.REGION), sum(EX(y.SQUARE_FOOTAGE)))
        FROM (SELECT DISTINCT * FROM clean_stores) y WHERE y.REGION = s.REGION) AS REGION_CA_PAR_SURFACE,
       (SELECT R2DIV((SELECT sum(EX(AMOUNT)) FROM sales x WHERE x.REGION = s.REGION), sum(EX(y.EMPLOYEE_COUNT)))
        FROM (SELECT DISTINCT * FROM clean_stores) y WHERE y.REGION = s.REGION) AS REGION_CA_PAR_EMPLOYE
FROM (SELECT DISTINCT * FROM clean_stores) s
GROUP BY REGION, STORE_TYPE
