-- Sales paired with each matching promotion, or alone.
SELECT CASE WHEN p.PROMOTION_ID IS NOT NULL THEN 'AVEC PROMOTION' ELSE 'SANS PROMOTION' END AS PERIODE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(s.AMOUNT)), count(s.AMOUNT)) AS PANIER_MOYEN
FROM sales s
LEFT JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY 1
ORDER BY TOTAL_VENTES DESC NULLS LAST, PERIODE
