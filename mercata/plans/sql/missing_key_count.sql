-- Clean rows without an identifier.
SELECT * FROM (
SELECT 'financial_transactions' AS TABLE_NAME, count(*) FILTER (WHERE TRANSACTION_ID IS NULL) AS MISSING FROM clean_transactions
UNION ALL SELECT 'promotions' AS TABLE_NAME, count(*) FILTER (WHERE PROMOTION_ID IS NULL) AS MISSING FROM clean_promotions
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, count(*) FILTER (WHERE CAMPAIGN_ID IS NULL) AS MISSING FROM clean_campaigns
UNION ALL SELECT 'product_reviews' AS TABLE_NAME, count(*) FILTER (WHERE REVIEW_ID IS NULL) AS MISSING FROM clean_reviews
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, count(*) FILTER (WHERE INTERACTION_ID IS NULL) AS MISSING FROM clean_service
UNION ALL SELECT 'shipments' AS TABLE_NAME, count(*) FILTER (WHERE SHIPMENT_ID IS NULL) AS MISSING FROM clean_shipments
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, count(*) FILTER (WHERE CUSTOMER_ID IS NULL) AS MISSING FROM clean_customers
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, count(*) FILTER (WHERE SUPPLIER_ID IS NULL) AS MISSING FROM clean_suppliers
UNION ALL SELECT 'employee_records' AS TABLE_NAME, count(*) FILTER (WHERE EMPLOYEE_ID IS NULL) AS MISSING FROM clean_employees
UNION ALL SELECT 'inventory' AS TABLE_NAME, count(*) FILTER (WHERE PRODUCT_ID IS NULL) AS MISSING FROM clean_inventory
UNION ALL SELECT 'store_locations' AS TABLE_NAME, count(*) FILTER (WHERE STORE_ID IS NULL) AS MISSING FROM clean_stores
) ORDER BY TABLE_NAME
