SELECT source, reason, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'product' AS source,
           CASE WHEN id IS NULL THEN 'null_id' WHEN vendor IS NULL THEN 'null_vendor' ELSE 'shifted_vendor' END AS reason
    FROM product_listings WHERE id IS NULL OR vendor IS NULL OR vendor LIKE '%:%'
    UNION ALL SELECT 'price', 'bad_time' FROM typed_prices WHERE observed_at IS NULL
    UNION ALL SELECT 'price', 'duplicate' FROM (
        SELECT count(*) OVER (PARTITION BY product_daily_id, observed_at) AS n,
               row_number() OVER (PARTITION BY product_daily_id, observed_at) AS r
        FROM typed_prices WHERE observed_at IS NOT NULL) WHERE r > 1
) GROUP BY 1, 2
