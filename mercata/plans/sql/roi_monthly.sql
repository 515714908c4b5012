-- Monthly campaign revenue, spend and ROI.
SELECT ANNEE, MOIS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES, R2(sum(EX(CAMPAIGN_BUDGET))) AS TOTAL_BUDGET,
       R2DIV((sum(EX(AMOUNT)) - sum(EX(CAMPAIGN_BUDGET))) * 100, sum(EX(CAMPAIGN_BUDGET))) AS ROI_PCT, CASE WHEN ANNEE IS NOT NULL AND MOIS IS NOT NULL THEN CAST(ANNEE AS VARCHAR) || '-' || lpad(CAST(MOIS AS VARCHAR), 2, '0') END AS PERIODE
FROM (SELECT * FROM sales_mart WHERE IS_CAMPAIGN) m GROUP BY ANNEE, MOIS ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
