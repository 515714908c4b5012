-- Promotion mart counting each matching sale and review once per promotion.
WITH pg AS (SELECT DISTINCT * FROM clean_promotions),
sl AS (
  SELECT pg.PROMOTION_ID, pg.PRODUCT_CATEGORY, pg.PROMOTION_TYPE, pg.DISCOUNT_PERCENTAGE, pg.START_DATE,
         pg.END_DATE, pg.REGION, count(s.TRANSACTION_ID) AS n, sum(EX(s.AMOUNT)) AS amt
  FROM pg LEFT JOIN sales s ON s.REGION = pg.REGION AND s.TRANSACTION_DATE BETWEEN pg.START_DATE AND pg.END_DATE
  GROUP BY ALL
),
rv AS (
  SELECT pg.PROMOTION_ID, pg.PRODUCT_CATEGORY, pg.PROMOTION_TYPE, pg.DISCOUNT_PERCENTAGE, pg.START_DATE,
         pg.END_DATE, pg.REGION, count(r.REVIEW_ID) AS m, sum(EX(r.RATING_3)) AS rs, count(r.RATING_3) AS rn
  FROM pg LEFT JOIN clean_reviews r
    ON r.PRODUCT_CATEGORY = pg.PRODUCT_CATEGORY AND r.REVIEW_DATE BETWEEN pg.START_DATE AND pg.END_DATE
  GROUP BY ALL
)
SELECT sl.PROMOTION_ID, sl.PROMOTION_TYPE, sl.PRODUCT_CATEGORY, sl.REGION, sl.START_DATE, sl.END_DATE,
       R2(EX(sl.DISCOUNT_PERCENTAGE) * 100) AS DISCOUNT_PCT,
       CAST(date_diff('day', sl.START_DATE, sl.END_DATE) AS BIGINT) AS DURATION_DAYS,
       sl.n AS NB_TRANSACTIONS, R2(sl.amt) AS TOTAL_VENTES, R2DIV(sl.amt, sl.n) AS PANIER_MOYEN,
       R2DIV(rv.rs, rv.rn) AS AVG_RATING, rv.m AS NB_AVIS,
       current_date BETWEEN sl.START_DATE AND sl.END_DATE AS IS_ACTIVE
FROM sl JOIN rv
  ON sl.PROMOTION_ID IS NOT DISTINCT FROM rv.PROMOTION_ID AND sl.PRODUCT_CATEGORY IS NOT DISTINCT FROM rv.PRODUCT_CATEGORY
 AND sl.PROMOTION_TYPE IS NOT DISTINCT FROM rv.PROMOTION_TYPE AND sl.DISCOUNT_PERCENTAGE IS NOT DISTINCT FROM rv.DISCOUNT_PERCENTAGE
 AND sl.START_DATE IS NOT DISTINCT FROM rv.START_DATE AND sl.END_DATE IS NOT DISTINCT FROM rv.END_DATE
 AND sl.REGION IS NOT DISTINCT FROM rv.REGION
