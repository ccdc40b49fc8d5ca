SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_date
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL SELECT 'fct_prices', CAST(count(*) AS BIGINT) FROM fct_prices
UNION ALL SELECT 'mart_price_trends', CAST(count(*) AS BIGINT) FROM (
    SELECT 1 FROM trend_rows GROUP BY vendor, date_trunc('month', observed_at))
