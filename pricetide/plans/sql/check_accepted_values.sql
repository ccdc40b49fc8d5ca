SELECT 'stg_prices' AS model, 'price_format' AS column_name, price_format AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_prices
WHERE price_format IS NOT NULL AND price_format NOT IN ('plain_price', 'unit_price', 'multi_buy', 'estimated', 'other')
GROUP BY price_format
UNION ALL
SELECT 'dim_products', 'key_tier', key_tier, CAST(count(*) AS BIGINT)
FROM dim_products
WHERE key_tier IS NOT NULL AND key_tier NOT IN ('upc', 'sku', 'hash', 'unknown')
GROUP BY key_tier
