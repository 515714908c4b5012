-- Monthly revenue of the sales mart.
SELECT ANNEE, MOIS, R2(sum(EX(AMOUNT))) AS TOTAL_VENTES, CASE WHEN ANNEE IS NOT NULL AND MOIS IS NOT NULL THEN CAST(ANNEE AS VARCHAR) || '-' || lpad(CAST(MOIS AS VARCHAR), 2, '0') END AS PERIODE
FROM sales_mart GROUP BY ANNEE, MOIS ORDER BY ANNEE NULLS LAST, MOIS NULLS LAST
