-- One row per sale with its first promotion, campaign and shipment.
WITH s AS (SELECT *, row_number() OVER () AS sid FROM sales),
bp AS (
  SELECT * FROM (
    SELECT s.sid, p.PROMOTION_ID, p.PROMOTION_TYPE, p.PRODUCT_CATEGORY AS PROMO_PRODUCT_CATEGORY, p.DISCOUNT_PERCENTAGE,
           row_number() OVER (PARTITION BY s.sid ORDER BY p.START_DATE DESC, p.PROMOTION_ID NULLS LAST,
             p.PRODUCT_CATEGORY NULLS LAST, p.PROMOTION_TYPE NULLS LAST, p.DISCOUNT_PERCENTAGE NULLS LAST,
             p.END_DATE NULLS LAST) AS rn
    FROM s JOIN clean_promotions p ON s.REGION = p.REGION AND s.TRANSACTION_DATE BETWEEN p.START_DATE AND p.END_DATE
  ) WHERE rn = 1
),
bc AS (
  SELECT * FROM (
    SELECT s.sid, c.CAMPAIGN_ID, c.CAMPAIGN_NAME, c.CAMPAIGN_TYPE, c.TARGET_AUDIENCE, c.BUDGET AS CAMPAIGN_BUDGET,
           c.REACH AS CAMPAIGN_REACH, c.CONVERSION_RATE AS CAMPAIGN_CONVERSION_RATE,
           row_number() OVER (PARTITION BY s.sid ORDER BY c.START_DATE DESC, c.CAMPAIGN_ID NULLS LAST,
             c.CAMPAIGN_NAME NULLS LAST, c.CAMPAIGN_TYPE NULLS LAST, c.PRODUCT_CATEGORY NULLS LAST,
             c.TARGET_AUDIENCE NULLS LAST, c.END_DATE NULLS LAST, c.BUDGET NULLS LAST, c.REACH NULLS LAST,
             c.CONVERSION_RATE NULLS LAST) AS rn
    FROM s JOIN clean_campaigns c ON s.REGION = c.REGION AND s.TRANSACTION_DATE BETWEEN c.START_DATE AND c.END_DATE
  ) WHERE rn = 1
),
bh AS (
  SELECT * FROM (
    SELECT s.sid, h.SHIPMENT_ID, h.SHIPPING_METHOD, h.STATUS AS SHIPPING_STATUS, h.SHIPPING_COST, h.CARRIER,
           h.DESTINATION_REGION, CAST(date_diff('day', h.SHIP_DATE, h.ESTIMATED_DELIVERY) AS BIGINT) AS ESTIMATED_LEAD_DAYS,
           row_number() OVER (PARTITION BY s.sid ORDER BY h.SHIPMENT_ID NULLS LAST, h.ORDER_ID NULLS LAST,
             h.ESTIMATED_DELIVERY NULLS LAST, h.SHIPPING_METHOD NULLS LAST, h.STATUS NULLS LAST,
             h.SHIPPING_COST NULLS LAST, h.DESTINATION_COUNTRY NULLS LAST, h.CARRIER NULLS LAST) AS rn
    FROM s JOIN clean_shipments h ON s.REGION = h.DESTINATION_REGION AND s.TRANSACTION_DATE = h.SHIP_DATE
  ) WHERE rn = 1
)
SELECT s.TRANSACTION_ID, s.TRANSACTION_DATE,
       CAST(year(s.TRANSACTION_DATE) AS BIGINT) AS ANNEE, CAST(month(s.TRANSACTION_DATE) AS BIGINT) AS MOIS,
       CAST(dayofweek(s.TRANSACTION_DATE) AS BIGINT) AS JOUR_SEMAINE,
       s.TRANSACTION_TYPE, s.AMOUNT, s.PAYMENT_METHOD, s.ENTITY, s.REGION, s.ACCOUNT_CODE,
       bp.PROMOTION_ID, bp.PROMOTION_TYPE, bp.PROMO_PRODUCT_CATEGORY, bp.DISCOUNT_PERCENTAGE,
       bp.PROMOTION_ID IS NOT NULL AS IS_PROMO,
       bc.CAMPAIGN_ID, bc.CAMPAIGN_NAME, bc.CAMPAIGN_TYPE, bc.TARGET_AUDIENCE, bc.CAMPAIGN_BUDGET,
       bc.CAMPAIGN_REACH, bc.CAMPAIGN_CONVERSION_RATE, bc.CAMPAIGN_ID IS NOT NULL AS IS_CAMPAIGN,
       bh.SHIPMENT_ID, bh.SHIPPING_METHOD, bh.SHIPPING_STATUS, bh.SHIPPING_COST, bh.CARRIER,
       bh.DESTINATION_REGION, bh.ESTIMATED_LEAD_DAYS
FROM s LEFT JOIN bp ON bp.sid = s.sid LEFT JOIN bc ON bc.sid = s.sid LEFT JOIN bh ON bh.sid = s.sid
