-- Revenue per sales day of each promotion against the unpromoted sales days before it.
SELECT p.*, R2DIV(sum(CASE WHEN d.day >= START_DATE THEN d.amount END), count(CASE WHEN d.day >= START_DATE THEN 1 END)) AS CA_JOUR_PROMO,
       count(CASE WHEN d.day < START_DATE AND free THEN 1 END) AS NB_JOURS_BASE,
       R2DIV(sum(CASE WHEN d.day < START_DATE AND free THEN d.amount END), count(CASE WHEN d.day < START_DATE AND free THEN 1 END)) AS CA_JOUR_BASE,
       round(100 * (avg(CASE WHEN d.day >= START_DATE THEN CAST(d.amount AS DOUBLE) END) / avg(CASE WHEN d.day < START_DATE AND free THEN CAST(d.amount AS DOUBLE) END) - 1), 2) AS LIFT_PCT
FROM (SELECT DISTINCT PROMOTION_ID, PROMOTION_TYPE, PRODUCT_CATEGORY, REGION, R2(EX(DISCOUNT_PERCENTAGE) * 100) AS DISCOUNT_PCT, START_DATE, END_DATE FROM clean_promotions) p
LEFT JOIN (SELECT REGION AS r, ACCOUNT_CODE AS c, TRANSACTION_DATE AS day, sum(EX(AMOUNT)) AS amount,
                  NOT EXISTS (SELECT 1 FROM clean_promotions q WHERE q.REGION = r AND q.PRODUCT_CATEGORY = c AND day BETWEEN q.START_DATE AND q.END_DATE) AS free
           FROM sales GROUP BY ALL) d
  ON d.r = REGION AND d.c = PRODUCT_CATEGORY AND d.day BETWEEN START_DATE - 60 AND END_DATE
GROUP BY ALL
