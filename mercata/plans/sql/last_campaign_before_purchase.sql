-- Every purchase with the latest campaign of its category begun in the customer's region.
WITH regions AS (
  SELECT CUSTOMER_ID, min(REGION) AS REGION FROM clean_customers GROUP BY CUSTOMER_ID
), bought AS (
  SELECT row_number() OVER () AS rid, p.*, r.REGION FROM clean_purchases p LEFT JOIN regions r ON r.CUSTOMER_ID = p.CUSTOMER_ID
), ranked AS (
  SELECT b.*, c.CAMPAIGN_ID, c.START_DATE, c.END_DATE,
         row_number() OVER (PARTITION BY rid ORDER BY START_DATE DESC, END_DATE DESC, CAMPAIGN_ID) AS place
  FROM bought b LEFT JOIN clean_campaigns c
    ON c.REGION = b.REGION AND c.PRODUCT_CATEGORY = b.PRODUCT_CATEGORY AND c.START_DATE <= b.PURCHASE_DATE
)
SELECT PURCHASE_ID, CUSTOMER_ID, PURCHASE_DATE, PRODUCT_CATEGORY, AMOUNT, REGION, CAMPAIGN_ID,
       PURCHASE_DATE - START_DATE AS JOURS_DEPUIS_DEBUT, PURCHASE_DATE <= END_DATE AS EN_COURS
FROM ranked WHERE place = 1
