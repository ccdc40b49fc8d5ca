SELECT split_part(stable_product_id, '|', 2) AS key_tier, CAST(count(*) AS BIGINT) AS id_rows,
       CAST(count(DISTINCT product_daily_id) AS BIGINT) AS daily_ids, CAST(count(DISTINCT product_key) AS BIGINT) AS products
FROM int_products GROUP BY 1
