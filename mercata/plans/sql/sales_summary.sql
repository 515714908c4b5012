-- Headline figures of the sales mart.
SELECT count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(AMOUNT)), count(AMOUNT)) AS PANIER_MOYEN, count(DISTINCT REGION) AS NB_REGIONS
FROM sales_mart
