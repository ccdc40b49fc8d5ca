SELECT product_key, observed_at, prev_observed_at, prev_price, price,
       CAST(price - prev_price AS DOUBLE) * 100 / CAST(prev_price AS DOUBLE) AS change_pct
FROM (
    SELECT product_key, observed_at, price,
           lag(observed_at) OVER (PARTITION BY product_key ORDER BY observed_at) AS prev_observed_at,
           lag(price) OVER (PARTITION BY product_key ORDER BY observed_at) AS prev_price
    FROM (SELECT product_key, observed_at, min(current_price) AS price FROM valid_facts GROUP BY 1, 2)
)
WHERE prev_price IS NOT NULL AND price <> prev_price
