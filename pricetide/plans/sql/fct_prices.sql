SELECT
    coalesce(i.product_key, '-1') AS product_key,
    CAST(year(p.observed_at) * 10000 + month(p.observed_at) * 100 + day(p.observed_at) AS INTEGER) AS date_key,
    p.observed_at, p.price_format, p.current_price, p.old_price, p.is_on_sale,
    coalesce(p.price_format = 'plain_price' AND p.current_price > 0, false) AS is_valid_price
FROM stg_prices p
LEFT JOIN (SELECT product_daily_id, product_key FROM int_products) i
    ON p.product_daily_id = i.product_daily_id
