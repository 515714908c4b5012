-- Monthly promoted sales and mean discount.
SELECT CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES, R2DIV(sum(EX(p.DISCOUNT_PERCENTAGE) * 100), count(p.DISCOUNT_PERCENTAGE)) AS AVG_DISCOUNT_PCT
FROM sales s
JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY 1, 2
ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
