SELECT f.*, d.vendor, d.upc_normalized
FROM fct_prices f JOIN dim_products d ON f.product_key = d.product_key
