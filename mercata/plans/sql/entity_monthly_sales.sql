-- Monthly sales per trading entity.
SELECT ENTITY, CAST(year(TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(TRANSACTION_DATE) AS BIGINT) AS MOIS,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES
FROM sales GROUP BY 1, 2, 3
