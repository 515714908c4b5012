-- Sales paired with each matching campaign, or alone.
SELECT CASE WHEN c.CAMPAIGN_ID IS NOT NULL THEN 'AVEC CAMPAGNE' ELSE 'SANS CAMPAGNE' END AS PERIODE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(s.AMOUNT)), count(s.AMOUNT)) AS PANIER_MOYEN
FROM sales s
LEFT JOIN clean_campaigns c
  ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
GROUP BY 1
ORDER BY TOTAL_VENTES DESC NULLS LAST, PERIODE
