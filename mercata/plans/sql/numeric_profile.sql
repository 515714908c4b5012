-- Range, mean, negatives and NULLs of numeric raw fields, parsed as cleaning does.
SELECT 'customer_demographics' AS TABLE_NAME, 'annual_income' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT SN(annual_income) AS v FROM customer_demographics)
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'duration_minutes' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(duration_minutes) AS v FROM service_interactions)
UNION ALL SELECT 'service_interactions' AS TABLE_NAME, 'customer_satisfaction' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(customer_satisfaction) AS v FROM service_interactions)
UNION ALL SELECT 'financial_transactions' AS TABLE_NAME, 'amount' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT SN(amount) AS v FROM financial_transactions)
UNION ALL SELECT 'promotions' AS TABLE_NAME, 'discount_percentage' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(discount_percentage) AS v FROM promotions)
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, 'budget' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT SN(budget) AS v FROM marketing_campaigns)
UNION ALL SELECT 'marketing_campaigns' AS TABLE_NAME, 'conversion_rate' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(conversion_rate) AS v FROM marketing_campaigns)
UNION ALL SELECT 'shipments' AS TABLE_NAME, 'shipping_cost' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(shipping_cost) AS v FROM shipments)
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, 'lead_time' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(lead_time) AS v FROM supplier_information)
UNION ALL SELECT 'supplier_information' AS TABLE_NAME, 'reliability_score' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT N(reliability_score) AS v FROM supplier_information)
UNION ALL SELECT 'employee_records' AS TABLE_NAME, 'salary' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT SN(salary) AS v FROM employee_records)
UNION ALL SELECT 'inventory' AS TABLE_NAME, 'current_stock' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT CAST(json_extract_string(raw_data, '$.current_stock') AS DOUBLE) AS v FROM inventory)
UNION ALL SELECT 'inventory' AS TABLE_NAME, 'reorder_point' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT CAST(json_extract_string(raw_data, '$.reorder_point') AS DOUBLE) AS v FROM inventory)
UNION ALL SELECT 'store_locations' AS TABLE_NAME, 'square_footage' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT CAST(json_extract_string(raw_data, '$.square_footage') AS DOUBLE) AS v FROM store_locations)
UNION ALL SELECT 'store_locations' AS TABLE_NAME, 'employee_count' AS COLUMN_NAME, min(v) AS MIN_VALUE, max(v) AS MAX_VALUE, avg(v) AS AVG_VALUE, count(*) FILTER (WHERE v < 0) AS NB_NEGATIFS, count(*) FILTER (WHERE v IS NULL) AS NB_NULLS FROM (SELECT CAST(json_extract_string(raw_data, '$.employee_count') AS DOUBLE) AS v FROM store_locations)
