-- Categories of the promotion mart.
SELECT DISTINCT PRODUCT_CATEGORY FROM promotion_mart ORDER BY PRODUCT_CATEGORY NULLS LAST
