-- Row counts of the three marts.
SELECT 'VENTES_ENRICHIES' AS TABLE_NAME, (SELECT count(*) FROM sales_mart) AS NB_ROWS
UNION ALL SELECT 'PROMOTIONS_ACTIVES', (SELECT count(*) FROM promotion_mart)
UNION ALL SELECT 'CLIENTS_ENRICHIS', (SELECT count(*) FROM clean_customers)
