-- How much more often a word stands in a category's dissatisfied reviews than in its others.
WITH rated AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM clean_reviews WHERE RATING_3 IS NOT NULL)
), said AS (
  SELECT DISTINCT rid, PRODUCT_CATEGORY, RATING_3 < 3 AS unhappy,
         unnest(regexp_extract_all(lower(concat_ws(' ', REVIEW_TITLE, REVIEW_TEXT)), '[\p{L}\p{M}]+')) AS MOT
  FROM rated
), totals AS (
  SELECT PRODUCT_CATEGORY AS c, count(CASE WHEN RATING_3 < 3 THEN 1 END) AS u, count(CASE WHEN RATING_3 >= 3 THEN 1 END) AS o
  FROM rated GROUP BY PRODUCT_CATEGORY
)
SELECT PRODUCT_CATEGORY, MOT, count(CASE WHEN unhappy THEN 1 END) AS NB_INSATISFAITS, count(CASE WHEN NOT unhappy THEN 1 END) AS NB_AUTRES,
       100.0::DOUBLE * count(CASE WHEN unhappy THEN 1 END) / nullif(max(u), 0) - 100.0::DOUBLE * count(CASE WHEN NOT unhappy THEN 1 END) / nullif(max(o), 0) AS ECART_PTS
FROM said JOIN totals ON c IS NOT DISTINCT FROM PRODUCT_CATEGORY
GROUP BY PRODUCT_CATEGORY, MOT
