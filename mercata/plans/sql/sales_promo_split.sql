-- Mart rows with and without a promotion.
SELECT CASE WHEN IS_PROMO THEN 'Avec promotion' ELSE 'Sans promotion' END AS PERIODE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(AMOUNT)), count(AMOUNT)) AS PANIER_MOYEN
FROM sales_mart GROUP BY 1 ORDER BY PERIODE
