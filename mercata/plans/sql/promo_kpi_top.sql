-- The ten promotions with the highest revenue in the promotion mart.
SELECT PROMOTION_ID, PROMOTION_TYPE, PRODUCT_CATEGORY, REGION, DISCOUNT_PCT, NB_TRANSACTIONS, TOTAL_VENTES, DURATION_DAYS
FROM promotion_mart
ORDER BY TOTAL_VENTES DESC NULLS LAST, PROMOTION_ID, PROMOTION_TYPE, PRODUCT_CATEGORY, REGION, DISCOUNT_PCT,
         NB_TRANSACTIONS, DURATION_DAYS
LIMIT 10
