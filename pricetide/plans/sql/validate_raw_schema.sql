SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.source AND upper(trim(c.column_name)) = r.column_name) AS present
FROM (VALUES
    ('PRODUCT', 'ID', 'product_listings'), ('PRODUCT', 'VENDOR', 'product_listings'),
    ('PRODUCT', 'PRODUCT_NAME', 'product_listings'), ('PRODUCT', 'BRAND', 'product_listings'),
    ('PRODUCT', 'UNITS', 'product_listings'), ('PRODUCT', 'SKU', 'product_listings'),
    ('PRODUCT', 'UPC', 'product_listings'), ('PRODUCT', 'DETAIL_URL', 'product_listings'),
    ('PRICE', 'PRODUCT_ID', 'price_observations'), ('PRICE', 'NOWTIME', 'price_observations'),
    ('PRICE', 'CURRENT_PRICE', 'price_observations'), ('PRICE', 'OLD_PRICE', 'price_observations'),
    ('PRICE', 'PRICE_PER_UNIT', 'price_observations'), ('PRICE', 'OTHER', 'price_observations')
) AS r(table_name, column_name, source)
