-- Each sale once: promoted when at least one promotion matches.
WITH flagged AS (
  SELECT s.*, EXISTS (
    SELECT 1 FROM clean_promotions p
    WHERE s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
  ) AS promoted
  FROM sales s
)
SELECT CASE WHEN promoted THEN 'AVEC PROMOTION' ELSE 'SANS PROMOTION' END AS PERIODE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(AMOUNT)), count(AMOUNT)) AS PANIER_MOYEN
FROM flagged GROUP BY 1
ORDER BY TOTAL_VENTES DESC NULLS LAST, PERIODE
