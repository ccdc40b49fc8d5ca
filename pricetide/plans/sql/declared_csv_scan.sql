SELECT
    CASE WHEN id IN ('', 'NULL') THEN NULL ELSE id END AS id,
    CASE WHEN vendor IN ('', 'NULL') THEN NULL ELSE vendor END AS vendor,
    CASE WHEN product_name IN ('', 'NULL') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN brand IN ('', 'NULL') THEN NULL ELSE brand END AS brand,
    CASE WHEN units IN ('', 'NULL') THEN NULL ELSE units END AS units,
    CASE WHEN sku IN ('', 'NULL') THEN NULL ELSE sku END AS sku,
    CASE WHEN upc IN ('', 'NULL') THEN NULL ELSE upc END AS upc,
    CASE WHEN detail_url IN ('', 'NULL') THEN NULL ELSE detail_url END AS detail_url
FROM product_listings
