-- Clean rows whose period is reversed.
SELECT 'promotions' AS TABLE_NAME, count(*) FILTER (WHERE START_DATE > END_DATE) AS INVALID FROM clean_promotions
UNION ALL SELECT 'marketing_campaigns', count(*) FILTER (WHERE START_DATE > END_DATE) FROM clean_campaigns
UNION ALL SELECT 'shipments', count(*) FILTER (WHERE SHIP_DATE > ESTIMATED_DELIVERY) FROM clean_shipments
