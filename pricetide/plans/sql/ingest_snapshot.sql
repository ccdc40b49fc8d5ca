SELECT 'PRODUCT' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM product_listings
UNION ALL SELECT 'PRICE', CAST(count(*) AS BIGINT) FROM price_observations
