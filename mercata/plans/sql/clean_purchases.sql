-- The clean purchases table.
SELECT * FROM clean_purchases
