SELECT product_key, min(vendor) AS vendor, CAST(count(DISTINCT product_daily_id) AS BIGINT) AS daily_ids,
       CAST(count(DISTINCT product_name) AS BIGINT) AS names
FROM int_products GROUP BY 1 HAVING count(DISTINCT product_name) > 1
