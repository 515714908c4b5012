-- Newly hired staff per region and year beside that year's service satisfaction.
WITH rated AS (
  SELECT REGION, year(INTERACTION_DATE) AS ANNEE, count(*) AS NB_INTERACTIONS,
         R2DIV(sum(EX(CUSTOMER_SATISFACTION)), count(CUSTOMER_SATISFACTION)) AS AVG_SATISFACTION,
         R2DIV(100 * count(CASE WHEN RESOLUTION_STATUS = 'ESCALATED' THEN 1 END), count(*)) AS ESCALATED_PCT
  FROM (SELECT DISTINCT * FROM clean_service) WHERE REGION IS NOT NULL AND INTERACTION_DATE IS NOT NULL GROUP BY ALL
), staff AS (
  SELECT r.REGION, r.ANNEE, count(DISTINCT e.EMPLOYEE_ID) AS NB_EMPLOYES,
         count(DISTINCT CASE WHEN year(e.HIRE_DATE) = r.ANNEE THEN e.EMPLOYEE_ID END) AS NB_EMBAUCHES
  FROM rated r LEFT JOIN clean_employees e ON e.REGION = r.REGION AND year(e.HIRE_DATE) <= r.ANNEE GROUP BY ALL
)
SELECT REGION, ANNEE, NB_EMPLOYES, NB_EMBAUCHES, R2DIV(100 * NB_EMBAUCHES, NB_EMPLOYES) AS RENOUVELLEMENT_PCT,
       NB_INTERACTIONS, AVG_SATISFACTION, ESCALATED_PCT
FROM rated JOIN staff USING (REGION, ANNEE)
