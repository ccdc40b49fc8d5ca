SELECT 'dim_date' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_key', product_key, CAST(count(*) AS BIGINT)
FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
