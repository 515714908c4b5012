-- Row counts of the raw tables, largest first.
SELECT 'financial_transactions' AS TABLE_NAME, count(*) AS NB_ROWS FROM financial_transactions
UNION ALL SELECT 'promotions' AS TABLE_NAME, count(*) AS NB_ROWS FROM promotions
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, count(*) AS NB_ROWS FROM marketing_campaigns
UNION ALL SELECT 'product_reviews' AS TABLE_NAME, count(*) AS NB_ROWS FROM product_reviews
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, count(*) AS NB_ROWS FROM service_interactions
UNION ALL SELECT 'shipments' AS TABLE_NAME, count(*) AS NB_ROWS FROM shipments
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, count(*) AS NB_ROWS FROM customer_demographics
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, count(*) AS NB_ROWS FROM supplier_information
UNION ALL SELECT 'employee_records' AS TABLE_NAME, count(*) AS NB_ROWS FROM employee_records
UNION ALL SELECT 'inventory' AS TABLE_NAME, count(*) AS NB_ROWS FROM inventory
UNION ALL SELECT 'store_locations' AS TABLE_NAME, count(*) AS NB_ROWS FROM store_locations
ORDER BY NB_ROWS DESC, TABLE_NAME
