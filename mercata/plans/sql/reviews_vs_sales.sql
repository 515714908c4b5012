-- Review ratings per category beside sales booked under the same account code.
WITH rated AS (
  SELECT PRODUCT_CATEGORY, sum(EX(RATING_3)) AS rsum, count(RATING_3) AS rn, count(REVIEW_ID) AS NB_AVIS
  FROM clean_reviews WHERE PRODUCT_CATEGORY IS NOT NULL GROUP BY PRODUCT_CATEGORY
), sold AS (
  SELECT ACCOUNT_CODE, count(*) AS n, sum(EX(AMOUNT)) AS revenue FROM sales GROUP BY ACCOUNT_CODE
)
SELECT r.PRODUCT_CATEGORY, R2DIV(r.rsum, r.rn) AS AVG_RATING, r.NB_AVIS,
       s.n AS NB_TRANSACTIONS, R2(s.revenue) AS TOTAL_VENTES
FROM rated r LEFT JOIN sold s ON s.ACCOUNT_CODE = r.PRODUCT_CATEGORY
ORDER BY CASE WHEN r.rn > 0 THEN CAST(r.rsum AS DOUBLE) / r.rn END DESC NULLS LAST, r.PRODUCT_CATEGORY
