SELECT
    trim(id, ' ') AS product_daily_id,
    coalesce(lower(trim(vendor, ' ')), 'unknown') AS vendor,
    trim(product_name, ' ') AS product_name,
    nullif(trim(brand, ' '), '') AS brand,
    nullif(trim(units, ' '), '') AS units,
    nullif(trim(sku, ' '), '') AS sku,
    nullif(trim(upc, ' '), '') AS upc,
    trim(detail_url, ' ') AS detail_url
FROM product_listings
WHERE id IS NOT NULL AND vendor IS NOT NULL AND vendor NOT LIKE '%:%'
