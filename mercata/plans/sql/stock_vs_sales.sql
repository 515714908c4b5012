-- Stock beside sales per region and category.
SELECT REGION, PRODUCT_CATEGORY, coalesce(s.n, 0) AS NB_PRODUITS, coalesce(s.low, 0) AS NB_REORDER, R2(s.stock) AS TOTAL_STOCK,
       coalesce(v.n, 0) AS NB_TRANSACTIONS, R2(v.amount) AS TOTAL_VENTES,
       R2DIV(s.stock * 100, sum(s.stock) OVER ()) AS PART_STOCK_PCT, R2DIV(v.amount * 100, sum(v.amount) OVER ()) AS PART_VENTES_PCT
FROM (SELECT REGION, PRODUCT_CATEGORY FROM clean_inventory
      UNION SELECT REGION, ACCOUNT_CODE FROM sales WHERE EXISTS (SELECT 1 FROM clean_inventory i WHERE i.PRODUCT_CATEGORY IS NOT DISTINCT FROM ACCOUNT_CODE)) k
LEFT JOIN (SELECT REGION AS r, PRODUCT_CATEGORY AS c, count(DISTINCT PRODUCT_ID) AS n, count(DISTINCT CASE WHEN REORDER_NEEDED THEN PRODUCT_ID END) AS low,
                  sum(EX(CURRENT_STOCK)) AS stock FROM (SELECT DISTINCT * FROM clean_inventory) GROUP BY ALL) s
  ON s.r IS NOT DISTINCT FROM REGION AND s.c IS NOT DISTINCT FROM PRODUCT_CATEGORY
LEFT JOIN (SELECT REGION AS r, ACCOUNT_CODE AS c, count(*) AS n, sum(EX(AMOUNT)) AS amount FROM sales GROUP BY ALL) v
  ON v.r IS NOT DISTINCT FROM REGION AND v.c IS NOT DISTINCT FROM PRODUCT_CATEGORY
