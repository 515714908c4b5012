-- Distinct stock rows at or below their reorder point.
SELECT DISTINCT REGION, COUNTRY, WAREHOUSE, PRODUCT_ID, PRODUCT_CATEGORY, CURRENT_STOCK, REORDER_POINT, LEAD_TIME, LAST_RESTOCK_DATE,
       date_diff('day', LAST_RESTOCK_DATE, current_date) AS DAYS_SINCE_RESTOCK
FROM clean_inventory
WHERE REORDER_NEEDED
