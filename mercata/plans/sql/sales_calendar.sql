-- Every calendar day with its sales, running promotions and campaigns.
WITH daily AS (
  SELECT TRANSACTION_DATE AS d, count(*) AS n, sum(EX(AMOUNT)) AS amount FROM sales GROUP BY TRANSACTION_DATE
), days AS (
  SELECT CAST(day AS DATE) AS JOUR FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(day)
)
SELECT JOUR, year(JOUR) AS ANNEE, quarter(JOUR) AS TRIMESTRE, month(JOUR) AS MOIS, dayofweek(JOUR) AS JOUR_SEMAINE,
       coalesce((SELECT n FROM daily WHERE d = JOUR), 0) AS NB_TRANSACTIONS,
       R2(coalesce((SELECT amount FROM daily WHERE d = JOUR), 0)) AS TOTAL_VENTES,
       R2(coalesce((SELECT sum(amount) FROM daily WHERE d BETWEEN date_trunc('year', JOUR) AND JOUR), 0)) AS CUMUL_ANNEE,
       R2(coalesce((SELECT amount FROM daily WHERE d = JOUR - 364), 0)) AS VENTES_AN_DERNIER,
       (SELECT count(DISTINCT PROMOTION_ID) FROM clean_promotions WHERE JOUR BETWEEN START_DATE AND END_DATE) AS NB_PROMOTIONS,
       (SELECT count(DISTINCT CAMPAIGN_ID) FROM clean_campaigns WHERE JOUR BETWEEN START_DATE AND END_DATE) AS NB_CAMPAGNES
FROM days
