-- Missing raw values in the key fields of every raw table.
SELECT 'financial_transactions' AS TABLE_NAME, 'transaction_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE transaction_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE transaction_id IS NULL) * 100, count(*)) AS PCT_NULL FROM financial_transactions
UNION ALL SELECT 'financial_transactions' AS TABLE_NAME, 'transaction_date' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE transaction_date IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE transaction_date IS NULL) * 100, count(*)) AS PCT_NULL FROM financial_transactions
UNION ALL SELECT 'financial_transactions' AS TABLE_NAME, 'amount' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE amount IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE amount IS NULL) * 100, count(*)) AS PCT_NULL FROM financial_transactions
UNION ALL SELECT 'promotions' AS TABLE_NAME, 'promotion_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE promotion_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE promotion_id IS NULL) * 100, count(*)) AS PCT_NULL FROM promotions
UNION ALL SELECT 'promotions' AS TABLE_NAME, 'discount_percentage' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE discount_percentage IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE discount_percentage IS NULL) * 100, count(*)) AS PCT_NULL FROM promotions
UNION ALL SELECT 'promotions' AS TABLE_NAME, 'start_date' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE start_date IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE start_date IS NULL) * 100, count(*)) AS PCT_NULL FROM promotions
UNION ALL SELECT 'promotions' AS TABLE_NAME, 'end_date' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE end_date IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE end_date IS NULL) * 100, count(*)) AS PCT_NULL FROM promotions
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, 'campaign_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE campaign_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE campaign_id IS NULL) * 100, count(*)) AS PCT_NULL FROM marketing_campaigns
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, 'budget' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE budget IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE budget IS NULL) * 100, count(*)) AS PCT_NULL FROM marketing_campaigns
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, 'conversion_rate' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE conversion_rate IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE conversion_rate IS NULL) * 100, count(*)) AS PCT_NULL FROM marketing_campaigns
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'interaction_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE interaction_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE interaction_id IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'interaction_date' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE interaction_date IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE interaction_date IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'interaction_type' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE interaction_type IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE interaction_type IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'issue_category' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE issue_category IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE issue_category IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'duration_minutes' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE duration_minutes IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE duration_minutes IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'customer_satisfaction' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE customer_satisfaction IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE customer_satisfaction IS NULL) * 100, count(*)) AS PCT_NULL FROM service_interactions
UNION ALL SELECT 'shipments' AS TABLE_NAME, 'shipment_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE shipment_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE shipment_id IS NULL) * 100, count(*)) AS PCT_NULL FROM shipments
UNION ALL SELECT 'shipments' AS TABLE_NAME, 'shipping_cost' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE shipping_cost IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE shipping_cost IS NULL) * 100, count(*)) AS PCT_NULL FROM shipments
UNION ALL SELECT 'shipments' AS TABLE_NAME, 'ship_date' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE ship_date IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE ship_date IS NULL) * 100, count(*)) AS PCT_NULL FROM shipments
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, 'customer_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE customer_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE customer_id IS NULL) * 100, count(*)) AS PCT_NULL FROM customer_demographics
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, 'name' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE name IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE name IS NULL) * 100, count(*)) AS PCT_NULL FROM customer_demographics
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, 'date_of_birth' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE date_of_birth IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE date_of_birth IS NULL) * 100, count(*)) AS PCT_NULL FROM customer_demographics
UNION ALL SELECT 'customer_demographics' AS TABLE_NAME, 'annual_income' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE annual_income IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE annual_income IS NULL) * 100, count(*)) AS PCT_NULL FROM customer_demographics
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, 'supplier_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE supplier_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE supplier_id IS NULL) * 100, count(*)) AS PCT_NULL FROM supplier_information
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, 'reliability_score' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE reliability_score IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE reliability_score IS NULL) * 100, count(*)) AS PCT_NULL FROM supplier_information
UNION ALL SELECT 'employee_records' AS TABLE_NAME, 'employee_id' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE employee_id IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE employee_id IS NULL) * 100, count(*)) AS PCT_NULL FROM employee_records
UNION ALL SELECT 'employee_records' AS TABLE_NAME, 'salary' AS COLUMN_NAME, count(*) AS TOTAL, count(*) FILTER (WHERE salary IS NULL) AS NB_NULL, R2DIV(count(*) FILTER (WHERE salary IS NULL) * 100, count(*)) AS PCT_NULL FROM employee_records
UNION ALL SELECT 'product_reviews', 'REVIEW_ID', count(*), count(*) FILTER (WHERE split_part(raw_line, chr(9), 1) IS NULL), CAST(NULL AS DOUBLE) FROM product_reviews
UNION ALL SELECT 'product_reviews', 'PRODUCT_ID', count(*), count(*) FILTER (WHERE split_part(raw_line, chr(9), 2) IS NULL), CAST(NULL AS DOUBLE) FROM product_reviews
UNION ALL SELECT 'product_reviews', 'REVIEW_DATE', count(*), count(*) FILTER (WHERE split_part(raw_line, chr(9), 8) IS NULL), CAST(NULL AS DOUBLE) FROM product_reviews
