WITH edges AS (
    SELECT DISTINCT product_daily_id AS id, link FROM (
        SELECT product_daily_id, 'u' || chr(1) || vendor || chr(1) || upc_normalized AS link FROM int_products WHERE upc_normalized IS NOT NULL
        UNION ALL SELECT product_daily_id, 's' || chr(1) || vendor || chr(1) || sku FROM int_products WHERE sku IS NOT NULL
        UNION ALL SELECT product_daily_id, 'i' || chr(1) || stable_product_id FROM int_products)
),
pairs AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM edges a JOIN edges b ON a.link = b.link
),
reach AS (
    SELECT * FROM (
        WITH RECURSIVE r(src, dst) AS (
            SELECT src, dst FROM pairs
            UNION
            SELECT r.src, p.dst FROM r JOIN pairs p ON r.dst = p.src
        ) SELECT src, min(dst) AS cluster_id FROM r GROUP BY src)
),
keys AS (SELECT DISTINCT product_daily_id AS id, product_key FROM int_products)
--end-ctes
SELECT r.src AS product_daily_id, r.cluster_id,
       CAST(s.cluster_size AS BIGINT) AS cluster_size, CAST(s.products AS BIGINT) AS products
FROM reach r JOIN (
    SELECT cluster_id, count(DISTINCT src) AS cluster_size,
           (SELECT count(DISTINCT k.product_key) FROM keys k JOIN reach r2 ON k.id = r2.src WHERE r2.cluster_id = x.cluster_id) AS products
    FROM reach x GROUP BY cluster_id
) s ON r.cluster_id = s.cluster_id
