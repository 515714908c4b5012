-- Promoted sales per promotion category.
SELECT p.PRODUCT_CATEGORY, count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(s.AMOUNT)), count(s.AMOUNT)) AS PANIER_MOYEN, R2DIV(sum(EX(p.DISCOUNT_PERCENTAGE) * 100), count(p.DISCOUNT_PERCENTAGE)) AS AVG_DISCOUNT_PCT
FROM sales s
JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY p.PRODUCT_CATEGORY
ORDER BY TOTAL_VENTES DESC NULLS LAST, PRODUCT_CATEGORY
