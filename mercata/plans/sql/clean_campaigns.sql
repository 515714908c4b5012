-- Rows of the clean table built from the raw table.
SELECT * FROM clean_campaigns
