-- Purchases and revenue of every store, per unit of floor area and per employee.
SELECT s.STORE_ID, STORE_NAME, STORE_TYPE, REGION, SQUARE_FOOTAGE, EMPLOYEE_COUNT, coalesce(n, 0) AS NB_ACHATS, coalesce(clients, 0) AS NB_CLIENTS,
       R2(amount) AS TOTAL_VENTES, R2DIV(amount, EX(SQUARE_FOOTAGE)) AS CA_PAR_SURFACE, R2DIV(amount, EX(EMPLOYEE_COUNT)) AS CA_PAR_EMPLOYE
FROM (SELECT DISTINCT * FROM clean_stores) s
LEFT JOIN (SELECT STORE_ID, count(*) AS n, count(DISTINCT CUSTOMER_ID) AS clients, sum(EX(AMOUNT)) AS amount FROM clean_purchases GROUP BY STORE_ID) p
  ON p.STORE_ID = s.STORE_ID
