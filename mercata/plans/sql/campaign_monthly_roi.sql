-- Monthly campaign budget, revenue and ROI over all sales paired with their campaigns.
SELECT CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS,
       count(DISTINCT c.CAMPAIGN_ID) AS NB_CAMPAGNES_ACTIVES, R2(sum(EX(c.BUDGET))) AS TOTAL_BUDGET,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_CA,
       R2DIV((sum(EX(s.AMOUNT)) - sum(EX(c.BUDGET))) * 100, sum(EX(c.BUDGET))) AS ROI_PCT
FROM sales s
LEFT JOIN clean_campaigns c
  ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
GROUP BY 1, 2
ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
