-- Promotion count, discount, revenue and rating per category.
SELECT PRODUCT_CATEGORY, count(*) AS NB_PROMOTIONS, R2DIV(sum(EX(DISCOUNT_PCT)), count(DISCOUNT_PCT)) AS AVG_DISCOUNT,
       R2(sum(EX(TOTAL_VENTES))) AS TOTAL_VENTES, R2DIV(sum(EX(AVG_RATING)), count(AVG_RATING)) AS AVG_RATING
FROM promotion_mart GROUP BY PRODUCT_CATEGORY ORDER BY TOTAL_VENTES DESC NULLS LAST, PRODUCT_CATEGORY
