-- Every promotion with the crossed sales and review measures of its period.
SELECT * FROM promotion_mart
