SELECT 'stg_products' AS model, 'product_daily_id' AS column_name, CAST(count_if(product_daily_id IS NULL) AS BIGINT) AS failures FROM stg_products
UNION ALL SELECT 'stg_prices', 'product_daily_id', CAST(count_if(product_daily_id IS NULL) AS BIGINT) FROM stg_prices
UNION ALL SELECT 'stg_prices', 'observed_at', CAST(count_if(observed_at IS NULL) AS BIGINT) FROM stg_prices
UNION ALL SELECT 'stg_prices', 'is_on_sale', CAST(count_if(is_on_sale IS NULL) AS BIGINT) FROM stg_prices
UNION ALL SELECT 'dim_date', 'date_key', CAST(count_if(date_key IS NULL) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_date', 'full_date', CAST(count_if(full_date IS NULL) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_products', 'product_key', CAST(count_if(product_key IS NULL) AS BIGINT) FROM dim_products
UNION ALL SELECT 'dim_products', 'vendor', CAST(count_if(vendor IS NULL) AS BIGINT) FROM dim_products
UNION ALL SELECT 'fct_prices', 'product_key', CAST(count_if(product_key IS NULL) AS BIGINT) FROM fct_prices
UNION ALL SELECT 'fct_prices', 'date_key', CAST(count_if(date_key IS NULL) AS BIGINT) FROM fct_prices
UNION ALL SELECT 'fct_prices', 'is_valid_price', CAST(count_if(is_valid_price IS NULL) AS BIGINT) FROM fct_prices
