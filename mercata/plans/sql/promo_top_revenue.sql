-- The ten promotions drawing the most revenue.
SELECT p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY, p.REGION,
       R2(EX(p.DISCOUNT_PERCENTAGE) * 100) AS DISCOUNT_PCT, p.START_DATE, p.END_DATE,
       CAST(date_diff('day', p.START_DATE, p.END_DATE) AS BIGINT) AS DURATION_DAYS,
       count(*) AS NB_TRANSACTIONS, R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES
FROM sales s
JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY, p.REGION, p.DISCOUNT_PERCENTAGE,
         p.START_DATE, p.END_DATE
ORDER BY TOTAL_VENTES DESC NULLS LAST, PROMOTION_ID, PROMOTION_TYPE, PRODUCT_CATEGORY, REGION, DISCOUNT_PCT,
         START_DATE, END_DATE, DURATION_DAYS, NB_TRANSACTIONS
LIMIT 10
