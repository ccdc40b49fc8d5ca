SELECT product_daily_id, CAST(count(*) AS BIGINT) AS rows, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM stg_prices p
WHERE NOT EXISTS (SELECT 1 FROM int_products i WHERE i.product_daily_id = p.product_daily_id)
GROUP BY product_daily_id
