-- Suppliers beside promotions per category and region.
SELECT PRODUCT_CATEGORY, REGION, coalesce(s.n, 0) AS NB_FOURNISSEURS, s.score AS AVG_RELIABILITY_PCT, s.lead AS AVG_LEAD_TIME,
       coalesce(p.n, 0) AS NB_PROMOTIONS
FROM (SELECT PRODUCT_CATEGORY, REGION FROM clean_suppliers UNION SELECT PRODUCT_CATEGORY, REGION FROM clean_promotions) k
LEFT JOIN (SELECT PRODUCT_CATEGORY AS c, REGION AS r, count(DISTINCT SUPPLIER_ID) AS n, R2DIV(sum(EX(RELIABILITY_SCORE) * 100), count(*)) AS score,
                  R2DIV(sum(EX(LEAD_TIME)), count(*)) AS lead
           FROM (SELECT DISTINCT * FROM clean_suppliers) GROUP BY ALL) s
  ON s.c IS NOT DISTINCT FROM PRODUCT_CATEGORY AND s.r IS NOT DISTINCT FROM REGION
LEFT JOIN (SELECT PRODUCT_CATEGORY AS c, REGION AS r, count(DISTINCT PROMOTION_ID) AS n FROM clean_promotions GROUP BY ALL) p
  ON p.c IS NOT DISTINCT FROM PRODUCT_CATEGORY AND p.r IS NOT DISTINCT FROM REGION
