-- Sales mart rows with and without a promotion.
SELECT IS_PROMO, count(*) AS NB_TRANSACTIONS,
       R2DIV(count(*) * 100, sum(count(*)) OVER ()) AS PCT
FROM sales_mart GROUP BY IS_PROMO ORDER BY IS_PROMO DESC
