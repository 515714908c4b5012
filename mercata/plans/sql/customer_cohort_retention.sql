-- Customers by the month of their first purchase, and who still buys later.
SELECT COHORTE, MOIS_ECOULES, NB_CLIENTS, R2DIV(NB_CLIENTS * 100, max(CASE WHEN MOIS_ECOULES = 0 THEN NB_CLIENTS END) OVER (PARTITION BY COHORTE)) AS RETENTION_PCT
FROM (SELECT CAST(date_trunc('month', f.d) AS DATE) AS COHORTE, date_diff('month', f.d, PURCHASE_DATE) AS MOIS_ECOULES, count(DISTINCT p.CUSTOMER_ID) AS NB_CLIENTS
      FROM clean_purchases p
      JOIN (SELECT CUSTOMER_ID, min(PURCHASE_DATE) AS d FROM clean_purchases GROUP BY CUSTOMER_ID) f ON f.CUSTOMER_ID = p.CUSTOMER_ID
      WHERE PURCHASE_DATE IS NOT NULL GROUP BY ALL)
