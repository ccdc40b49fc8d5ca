SELECT 'fct_prices' AS model, 'product_key' AS column_name, product_key AS value, CAST(count(*) AS BIGINT) AS failing_rows
FROM fct_prices
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
GROUP BY product_key
UNION ALL
SELECT 'fct_prices', 'date_key', CAST(date_key AS VARCHAR), CAST(count(*) AS BIGINT)
FROM fct_prices
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
GROUP BY date_key
