-- Each sale once: during a campaign when at least one campaign matches.
WITH flagged AS (
  SELECT s.*, EXISTS (
    SELECT 1 FROM clean_campaigns c
    WHERE s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
  ) AS matched
  FROM sales s
)
SELECT CASE WHEN matched THEN 'AVEC CAMPAGNE' ELSE 'SANS CAMPAGNE' END AS PERIODE,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(AMOUNT)), count(AMOUNT)) AS PANIER_MOYEN
FROM flagged GROUP BY 1
ORDER BY TOTAL_VENTES DESC NULLS LAST, PERIODE
