-- Customers with age and income bands and the service measures of their region.
WITH reg AS (
  SELECT REGION, count(DISTINCT INTERACTION_ID) AS NB_INTERACTIONS,
         R2DIV(sum(EX(CUSTOMER_SATISFACTION)), count(CUSTOMER_SATISFACTION)) AS AVG_SATISFACTION,
         count(*) FILTER (WHERE RESOLUTION_STATUS = 'RESOLVED') AS NB_RESOLVED,
         count(*) FILTER (WHERE RESOLUTION_STATUS = 'ESCALATED') AS NB_ESCALATED,
         count(*) FILTER (WHERE FOLLOW_UP_REQUIRED = 'YES') AS NB_FOLLOW_UP
  FROM clean_service WHERE REGION IS NOT NULL GROUP BY REGION
), c AS (
  SELECT *, CAST(year(current_date) - year(DATE_OF_BIRTH) AS BIGINT) AS AGE FROM clean_customers
)
SELECT c.CUSTOMER_ID, c.NAME, c.DATE_OF_BIRTH, c.AGE,
       CASE WHEN c.AGE < 30 THEN '< 30 ans' WHEN c.AGE BETWEEN 30 AND 44 THEN '30-44 ans'
            WHEN c.AGE BETWEEN 45 AND 59 THEN '45-59 ans' ELSE '60 ans et +' END AS TRANCHE_AGE,
       c.GENDER, c.REGION, c.COUNTRY, c.CITY, c.MARITAL_STATUS, c.ANNUAL_INCOME,
       CASE WHEN c.ANNUAL_INCOME < 50000 THEN '< 50K' WHEN c.ANNUAL_INCOME BETWEEN 50000 AND 100000 THEN '50K-100K'
            WHEN c.ANNUAL_INCOME BETWEEN 100001 AND 150000 THEN '100K-150K' ELSE '> 150K' END AS TRANCHE_REVENU,
       r.NB_INTERACTIONS, r.AVG_SATISFACTION, r.NB_RESOLVED, r.NB_ESCALATED, r.NB_FOLLOW_UP,
       CASE WHEN r.AVG_SATISFACTION >= 4 THEN 'SATISFAIT' WHEN r.AVG_SATISFACTION >= 3 THEN 'NEUTRE'
            WHEN r.AVG_SATISFACTION IS NOT NULL THEN 'INSATISFAIT' ELSE 'INCONNU' END AS SEGMENT_SATISFACTION
FROM c LEFT JOIN reg r ON c.REGION = r.REGION
