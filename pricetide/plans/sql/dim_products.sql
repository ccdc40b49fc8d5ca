SELECT product_key, stable_product_id, vendor, product_name, units, sku, upc, upc_normalized,
       split_part(stable_product_id, '|', 2) AS key_tier
FROM int_products
QUALIFY row_number() OVER (
    PARTITION BY product_key
    ORDER BY product_daily_id DESC NULLS LAST, stable_product_id ASC NULLS LAST, upc_normalized ASC NULLS LAST,
             vendor ASC NULLS LAST, product_name ASC NULLS LAST, units ASC NULLS LAST, sku ASC NULLS LAST,
             upc ASC NULLS LAST) = 1
UNION ALL
SELECT '-1', 'unknown', 'unknown', 'Unknown Product', NULL, NULL, NULL, NULL, 'unknown'
