-- Pair-weighted campaign measures per campaign product category.
WITH pairs AS (
  SELECT c.*, s.TRANSACTION_ID AS SALE_ID, s.AMOUNT
  FROM clean_campaigns c
  LEFT JOIN sales s
  ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
)
SELECT PRODUCT_CATEGORY,
       count(DISTINCT CAMPAIGN_ID) AS NB_CAMPAGNES,
       R2(sum(EX(BUDGET))) AS TOTAL_BUDGET,
       R2DIV(sum(EX(CONVERSION_RATE) * 100), count(CONVERSION_RATE)) AS AVG_CONVERSION_PCT,
       count(SALE_ID) AS NB_TRANSACTIONS,
       R2(sum(EX(AMOUNT))) AS TOTAL_CA,
       R2DIV(sum(EX(AMOUNT)), sum(EX(BUDGET))) AS RATIO_CA_BUDGET
FROM pairs
GROUP BY PRODUCT_CATEGORY
ORDER BY TOTAL_CA DESC NULLS LAST, PRODUCT_CATEGORY
