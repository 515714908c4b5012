-- Share of raw rows each cleaning job keeps.
SELECT TABLE_NAME, NB_RAW, NB_CLEAN, R2DIV(NB_CLEAN * 100, NB_RAW) AS PCT_KEPT FROM (
SELECT 'financial_transactions' AS TABLE_NAME, (SELECT count(*) FROM financial_transactions) AS NB_RAW, (SELECT count(*) FROM clean_transactions) AS NB_CLEAN
UNION ALL SELECT 'promotions' AS TABLE_NAME, (SELECT count(*) FROM promotions) AS NB_RAW, (SELECT count(*) FROM clean_promotions) AS NB_CLEAN
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, (SELECT count(*) FROM marketing_campaigns) AS NB_RAW, (SELECT count(*) FROM clean_campaigns) AS NB_CLEAN
UNION ALL SELECT 'product_reviews' AS TABLE_NAME, (SELECT count(*) FROM product_reviews) AS NB_RAW, (SELECT count(*) FROM clean_reviews) AS NB_CLEAN
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, (SELECT count(*) FROM service_interactions) AS NB_RAW, (SELECT count(*) FROM clean_service) AS NB_CLEAN
UNION ALL SELECT 'shipments' AS TABLE_NAME, (SELECT count(*) FROM shipments) AS NB_RAW, (SELECT count(*) FROM clean_shipments) AS NB_CLEAN
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, (SELECT count(*) FROM customer_demographics) AS NB_RAW, (SELECT count(*) FROM clean_customers) AS NB_CLEAN
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, (SELECT count(*) FROM supplier_information) AS NB_RAW, (SELECT count(*) FROM clean_suppliers) AS NB_CLEAN
UNION ALL SELECT 'employee_records' AS TABLE_NAME, (SELECT count(*) FROM employee_records) AS NB_RAW, (SELECT count(*) FROM clean_employees) AS NB_CLEAN
UNION ALL SELECT 'inventory' AS TABLE_NAME, (SELECT count(*) FROM inventory) AS NB_RAW, (SELECT count(*) FROM clean_inventory) AS NB_CLEAN
UNION ALL SELECT 'store_locations' AS TABLE_NAME, (SELECT count(*) FROM store_locations) AS NB_RAW, (SELECT count(*) FROM clean_stores) AS NB_CLEAN
) ORDER BY TABLE_NAME
