-- Promoted sales per discount band of the promotion's fraction.
SELECT CASE WHEN p.DISCOUNT_PERCENTAGE < 0.10 THEN '< 10%'
            WHEN p.DISCOUNT_PERCENTAGE BETWEEN 0.10 AND 0.20 THEN '10%-20%'
            WHEN p.DISCOUNT_PERCENTAGE <= 0.30 THEN '20%-30%'
            ELSE '> 30%' END AS TRANCHE_REMISE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(s.AMOUNT)), count(s.AMOUNT)) AS PANIER_MOYEN
FROM sales s
JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY 1
ORDER BY TOTAL_VENTES DESC NULLS LAST, TRANCHE_REMISE
