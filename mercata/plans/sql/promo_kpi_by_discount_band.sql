-- Promotion count, revenue and mean basket per rounded discount band.
SELECT CASE WHEN DISCOUNT_PCT < 10 THEN '< 10%' WHEN DISCOUNT_PCT BETWEEN 10 AND 20 THEN '10-20%'
            WHEN DISCOUNT_PCT BETWEEN 20 AND 30 THEN '20-30%' ELSE '> 30%' END AS TRANCHE_REMISE,
       count(*) AS NB_PROMOTIONS, R2(sum(EX(TOTAL_VENTES))) AS TOTAL_VENTES,
       R2DIV(sum(EX(PANIER_MOYEN)), count(PANIER_MOYEN)) AS AVG_PANIER
FROM promotion_mart GROUP BY 1 ORDER BY TOTAL_VENTES DESC NULLS LAST, TRANCHE_REMISE
