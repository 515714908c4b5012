-- Headline promotion figures, means unweighted over promotions.
SELECT count(*) AS NB_PROMOTIONS, R2DIV(sum(EX(DISCOUNT_PCT)), count(DISCOUNT_PCT)) AS AVG_DISCOUNT,
       R2(sum(EX(TOTAL_VENTES))) AS TOTAL_VENTES, R2DIV(sum(EX(PANIER_MOYEN)), count(PANIER_MOYEN)) AS AVG_PANIER,
       CAST(sum(NB_TRANSACTIONS) AS BIGINT) AS NB_TRANSACTIONS
FROM promotion_mart
