-- Shared subqueries of the reference SQL: the clean tables and the sales.

-- name: clean_transactions
SELECT transaction_id AS TRANSACTION_ID, D(transaction_date) AS TRANSACTION_DATE,
       T(transaction_type) AS TRANSACTION_TYPE, SN(amount) AS AMOUNT,
       T(payment_method) AS PAYMENT_METHOD, T(entity) AS ENTITY, T(region) AS REGION,
       T(account_code) AS ACCOUNT_CODE
FROM financial_transactions
WHERE transaction_id IS NOT NULL AND SN(amount) > 0

-- name: sales
SELECT * FROM clean_transactions WHERE TRANSACTION_TYPE = 'SALE'

-- name: clean_promotions
SELECT promotion_id AS PROMOTION_ID, T(product_category) AS PRODUCT_CATEGORY,
       T(promotion_type) AS PROMOTION_TYPE, N(discount_percentage) AS DISCOUNT_PERCENTAGE,
       D(start_date) AS START_DATE, D(end_date) AS END_DATE, T(region) AS REGION
FROM promotions
WHERE promotion_id IS NOT NULL AND N(discount_percentage) > 0 AND D(start_date) <= D(end_date)

-- name: clean_campaigns
SELECT campaign_id AS CAMPAIGN_ID, T(campaign_name) AS CAMPAIGN_NAME, T(campaign_type) AS CAMPAIGN_TYPE,
       T(product_category) AS PRODUCT_CATEGORY, T(target_audience) AS TARGET_AUDIENCE,
       D(start_date) AS START_DATE, D(end_date) AS END_DATE, T(region) AS REGION,
       SN(budget) AS BUDGET, SN(reach) AS REACH, N(conversion_rate) AS CONVERSION_RATE
FROM marketing_campaigns
WHERE campaign_id IS NOT NULL AND SN(budget) > 0 AND D(start_date) <= D(end_date)

-- name: review_fields
SELECT split_part(raw_line, chr(9), 1) AS f1, split_part(raw_line, chr(9), 2) AS f2,
       split_part(raw_line, chr(9), 3) AS f3, split_part(raw_line, chr(9), 4) AS f4,
       split_part(raw_line, chr(9), 5) AS f5, split_part(raw_line, chr(9), 6) AS f6,
       split_part(raw_line, chr(9), 7) AS f7, split_part(raw_line, chr(9), 8) AS f8,
       split_part(raw_line, chr(9), 9) AS f9, split_part(raw_line, chr(9), 10) AS f10,
       split_part(raw_line, chr(9), 11) AS f11, split_part(raw_line, chr(9), 12) AS f12,
       split_part(raw_line, chr(9), 13) AS f13
FROM product_reviews
WHERE raw_line IS NOT NULL

-- name: clean_reviews
SELECT f1 AS REVIEW_ID, f2 AS PRODUCT_ID, f3 AS REVIEWER_ID, f4 AS REVIEWER_NAME,
       N(f5) AS RATING_1, N(f6) AS RATING_2, N(f7) AS RATING_3,
       CASE WHEN regexp_full_match(f8, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN D(substr(f8, 1, 10)) END AS REVIEW_DATE,
       CASE WHEN regexp_full_match(f8, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
             AND D(substr(f8, 1, 10)) IS NOT NULL
            THEN CASE WHEN length(f8) = 10 THEN '00:00:00' ELSE substr(f8, 12, 8) END END AS REVIEW_TIME,
       f9 AS REVIEW_TITLE, f10 AS REVIEW_TEXT, T(f11) AS PRODUCT_SUBCATEGORY,
       T(f12) AS PRODUCT_CATEGORY, f13 AS PRODUCT_DESCRIPTION
FROM review_fields

-- name: clean_customers
SELECT customer_id AS CUSTOMER_ID, T(name) AS NAME, D(date_of_birth) AS DATE_OF_BIRTH,
       T(gender) AS GENDER, T(region) AS REGION, T(country) AS COUNTRY, T(city) AS CITY,
       T(marital_status) AS MARITAL_STATUS, SN(annual_income) AS ANNUAL_INCOME
FROM customer_demographics
WHERE customer_id IS NOT NULL AND SN(annual_income) > 0

-- name: clean_service
SELECT interaction_id AS INTERACTION_ID, D(interaction_date) AS INTERACTION_DATE,
       T(interaction_type) AS INTERACTION_TYPE, T(issue_category) AS ISSUE_CATEGORY,
       T(description) AS DESCRIPTION, N(duration_minutes) AS DURATION_MINUTES,
       T(resolution_status) AS RESOLUTION_STATUS, T(follow_up_required) AS FOLLOW_UP_REQUIRED,
       N(customer_satisfaction) AS CUSTOMER_SATISFACTION, T(region) AS REGION
FROM service_interactions
WHERE interaction_id IS NOT NULL AND N(duration_minutes) > 0 AND N(customer_satisfaction) > 0

-- name: clean_shipments
SELECT shipment_id AS SHIPMENT_ID, order_id AS ORDER_ID, D(ship_date) AS SHIP_DATE,
       D(estimated_delivery) AS ESTIMATED_DELIVERY, T(shipping_method) AS SHIPPING_METHOD,
       T(status) AS STATUS, N(shipping_cost) AS SHIPPING_COST,
       T(destination_region) AS DESTINATION_REGION, T(destination_country) AS DESTINATION_COUNTRY,
       T(carrier) AS CARRIER
FROM shipments
WHERE shipment_id IS NOT NULL AND N(shipping_cost) > 0 AND D(ship_date) <= D(estimated_delivery)

-- name: clean_suppliers
SELECT supplier_id AS SUPPLIER_ID, T(supplier_name) AS SUPPLIER_NAME,
       T(product_category) AS PRODUCT_CATEGORY, T(region) AS REGION, T(country) AS COUNTRY,
       T(city) AS CITY, N(lead_time) AS LEAD_TIME, N(reliability_score) AS RELIABILITY_SCORE,
       T(quality_rating) AS QUALITY_RATING
FROM supplier_information
WHERE supplier_id IS NOT NULL AND N(lead_time) > 0 AND N(reliability_score) > 0

-- name: clean_employees
SELECT employee_id AS EMPLOYEE_ID, T(name) AS NAME, D(date_of_birth) AS DATE_OF_BIRTH,
       D(hire_date) AS HIRE_DATE, T(department) AS DEPARTMENT, T(job_title) AS JOB_TITLE,
       SN(salary) AS SALARY, T(region) AS REGION, T(country) AS COUNTRY, L(email) AS EMAIL
FROM employee_records
WHERE employee_id IS NOT NULL AND SN(salary) > 0

-- name: inventory_fields
SELECT json_extract_string(raw_data, '$.product_id') AS PRODUCT_ID,
       T(json_extract_string(raw_data, '$.product_category')) AS PRODUCT_CATEGORY,
       T(json_extract_string(raw_data, '$.region')) AS REGION,
       T(json_extract_string(raw_data, '$.country')) AS COUNTRY,
       T(json_extract_string(raw_data, '$.warehouse')) AS WAREHOUSE,
       CAST(json_extract_string(raw_data, '$.current_stock') AS DOUBLE) AS CURRENT_STOCK,
       CAST(json_extract_string(raw_data, '$.reorder_point') AS DOUBLE) AS REORDER_POINT,
       CAST(json_extract_string(raw_data, '$.lead_time') AS DOUBLE) AS LEAD_TIME,
       D(json_extract_string(raw_data, '$.last_restock_date')) AS LAST_RESTOCK_DATE
FROM inventory

-- name: clean_inventory
SELECT *, coalesce(CURRENT_STOCK <= REORDER_POINT, FALSE) AS REORDER_NEEDED
FROM inventory_fields
WHERE PRODUCT_ID IS NOT NULL AND CURRENT_STOCK >= 0

-- name: store_fields
SELECT json_extract_string(raw_data, '$.store_id') AS STORE_ID,
       T(json_extract_string(raw_data, '$.store_name')) AS STORE_NAME,
       T(json_extract_string(raw_data, '$.store_type')) AS STORE_TYPE,
       T(json_extract_string(raw_data, '$.region')) AS REGION,
       T(json_extract_string(raw_data, '$.country')) AS COUNTRY,
       T(json_extract_string(raw_data, '$.city')) AS CITY,
       T(json_extract_string(raw_data, '$.address')) AS ADDRESS,
       json_extract_string(raw_data, '$.postal_code') AS POSTAL_CODE,
       CAST(json_extract_string(raw_data, '$.square_footage') AS DOUBLE) AS SQUARE_FOOTAGE,
       CAST(json_extract_string(raw_data, '$.employee_count') AS DOUBLE) AS EMPLOYEE_COUNT
FROM store_locations

-- name: clean_stores
SELECT * FROM store_fields
WHERE STORE_ID IS NOT NULL AND SQUARE_FOOTAGE > 0 AND EMPLOYEE_COUNT > 0

-- name: sales_mart
SELECT s.TRANSACTION_ID, s.TRANSACTION_DATE,
       CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS,
       CAST(dayofweek(s.TRANSACTION_DATE) AS BIGINT) AS JOUR_SEMAINE,
       s.TRANSACTION_TYPE, s.AMOUNT, s.PAYMENT_METHOD, s.ENTITY, s.REGION, s.ACCOUNT_CODE,
       p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY AS PROMO_PRODUCT_CATEGORY,
       p.DISCOUNT_PERCENTAGE, p.PROMOTION_ID IS NOT NULL AS IS_PROMO,
       c.CAMPAIGN_ID, c.CAMPAIGN_NAME, c.CAMPAIGN_TYPE, c.TARGET_AUDIENCE, c.BUDGET AS CAMPAIGN_BUDGET,
       c.REACH AS CAMPAIGN_REACH, c.CONVERSION_RATE AS CAMPAIGN_CONVERSION_RATE,
       c.CAMPAIGN_ID IS NOT NULL AS IS_CAMPAIGN,
       h.SHIPMENT_ID, h.SHIPPING_METHOD, h.STATUS AS SHIPPING_STATUS, h.SHIPPING_COST, h.CARRIER,
       h.DESTINATION_REGION, CAST(date_diff('day', h.SHIP_DATE, h.ESTIMATED_DELIVERY) AS BIGINT) AS ESTIMATED_LEAD_DAYS
FROM sales s
LEFT JOIN clean_promotions p
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
LEFT JOIN clean_campaigns c
  ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
LEFT JOIN clean_shipments h
  ON s.REGION = h.DESTINATION_REGION AND s.TRANSACTION_DATE = h.SHIP_DATE

-- name: promotion_mart
SELECT p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY, p.REGION, p.START_DATE, p.END_DATE,
       R2(EX(p.DISCOUNT_PERCENTAGE) * 100) AS DISCOUNT_PCT,
       CAST(date_diff('day', p.START_DATE, p.END_DATE) AS BIGINT) AS DURATION_DAYS,
       CAST(count(s.TRANSACTION_ID) AS BIGINT) AS NB_TRANSACTIONS,
       R2(sum(EX(s.AMOUNT))) AS TOTAL_VENTES,
       R2DIV(sum(EX(s.AMOUNT)), count(s.AMOUNT)) AS PANIER_MOYEN,
       R2DIV(sum(EX(r.RATING_3)), count(r.RATING_3)) AS AVG_RATING,
       CAST(count(r.REVIEW_ID) AS BIGINT) AS NB_AVIS,
       current_date BETWEEN p.START_DATE AND p.END_DATE AS IS_ACTIVE
FROM clean_promotions p
LEFT JOIN sales s
  ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
LEFT JOIN clean_reviews r
  ON r.PRODUCT_CATEGORY = p.PRODUCT_CATEGORY AND r.REVIEW_DATE BETWEEN p.START_DATE AND p.END_DATE
GROUP BY p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY, p.REGION, p.START_DATE, p.END_DATE,
         p.DISCOUNT_PERCENTAGE

-- name: clean_purchases
SELECT purchase_id AS PURCHASE_ID, customer_id AS CUSTOMER_ID, D(purchase_date) AS PURCHASE_DATE,
       store_id AS STORE_ID, T(product_category) AS PRODUCT_CATEGORY, SN(amount) AS AMOUNT
FROM customer_purchases
WHERE purchase_id IS NOT NULL AND SN(amount) > 0
