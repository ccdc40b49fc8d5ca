SELECT md5(stable_product_id) AS product_key, product_daily_id, stable_product_id, upc_normalized,
       vendor, product_name, units, sku, upc
FROM (
    SELECT *,
        CASE
            WHEN upc IS NOT NULL THEN vendor || '|upc|' || upc_normalized
            WHEN sku IS NOT NULL THEN vendor || '|sku|' || sku
            ELSE vendor || '|hash|' || md5(coalesce(product_name, '') || '|' || coalesce(units, ''))
        END AS stable_product_id
    FROM (
        SELECT *, CASE WHEN upc IS NULL THEN NULL
                       WHEN length(upc) >= 13 THEN substr(upc, 1, 13)
                       ELSE lpad(upc, 13, '0') END AS upc_normalized
        FROM stg_products
    )
)
