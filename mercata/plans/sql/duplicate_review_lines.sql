-- Review lines occurring more than once.
SELECT raw_line AS RAW_LINE, count(*) AS NB FROM product_reviews GROUP BY raw_line HAVING count(*) > 1
