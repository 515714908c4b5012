-- Raw and clean row counts of every source.
SELECT * FROM (
SELECT 'BRONZE' AS LAYER, 'financial_transactions' AS TABLE_NAME, count(*) AS NB_ROWS FROM financial_transactions
UNION ALL SELECT 'BRONZE' AS LAYER, 'promotions' AS TABLE_NAME, count(*) AS NB_ROWS FROM promotions
UNION ALL SELECT 'BRONZE' AS LAYER, 'marketing_campaigns' AS TABLE_NAME, count(*) AS NB_ROWS FROM marketing_campaigns
UNION ALL SELECT 'BRONZE' AS LAYER, 'product_reviews' AS TABLE_NAME, count(*) AS NB_ROWS FROM product_reviews
UNION ALL SELECT 'BRONZE' AS LAYER, 'service_interactions' AS TABLE_NAME, count(*) AS NB_ROWS FROM service_interactions
UNION ALL SELECT 'BRONZE' AS LAYER, 'shipments' AS TABLE_NAME, count(*) AS NB_ROWS FROM shipments
UNION ALL SELECT 'BRONZE' AS LAYER, 'customer_demographics' AS TABLE_NAME, count(*) AS NB_ROWS FROM customer_demographics
UNION ALL SELECT 'BRONZE' AS LAYER, 'supplier_information' AS TABLE_NAME, count(*) AS NB_ROWS FROM supplier_information
UNION ALL SELECT 'BRONZE' AS LAYER, 'employee_records' AS TABLE_NAME, count(*) AS NB_ROWS FROM employee_records
UNION ALL SELECT 'BRONZE' AS LAYER, 'inventory' AS TABLE_NAME, count(*) AS NB_ROWS FROM inventory
UNION ALL SELECT 'BRONZE' AS LAYER, 'store_locations' AS TABLE_NAME, count(*) AS NB_ROWS FROM store_locations
UNION ALL SELECT 'SILVER', 'financial_transactions', count(*) FROM clean_transactions
UNION ALL SELECT 'SILVER', 'promotions', count(*) FROM clean_promotions
UNION ALL SELECT 'SILVER', 'marketing_campaigns', count(*) FROM clean_campaigns
UNION ALL SELECT 'SILVER', 'product_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'SILVER', 'service_interactions', count(*) FROM clean_service
UNION ALL SELECT 'SILVER', 'shipments', count(*) FROM clean_shipments
UNION ALL SELECT 'SILVER', 'customer_demographics', count(*) FROM clean_customers
UNION ALL SELECT 'SILVER', 'supplier_information', count(*) FROM clean_suppliers
UNION ALL SELECT 'SILVER', 'employee_records', count(*) FROM clean_employees
UNION ALL SELECT 'SILVER', 'inventory', count(*) FROM clean_inventory
UNION ALL SELECT 'SILVER', 'store_locations', count(*) FROM clean_stores
) ORDER BY TABLE_NAME, LAYER
