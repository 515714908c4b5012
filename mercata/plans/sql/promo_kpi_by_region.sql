-- Promotion count, revenue and discount per region.
SELECT REGION, count(*) AS NB_PROMOTIONS, R2(sum(EX(TOTAL_VENTES))) AS TOTAL_VENTES,
       R2DIV(sum(EX(DISCOUNT_PCT)), count(DISCOUNT_PCT)) AS AVG_DISCOUNT
FROM promotion_mart GROUP BY REGION ORDER BY TOTAL_VENTES DESC NULLS LAST, REGION
