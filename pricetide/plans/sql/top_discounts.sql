SELECT vendor, price_month, CAST(row_number() OVER (PARTITION BY vendor, price_month ORDER BY discount_pct DESC, product_key) AS INTEGER) AS rank,
       product_key, discount_pct
FROM (
    SELECT vendor, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month, product_key,
           max(CAST(old_price - current_price AS DOUBLE) * 100 / CAST(old_price AS DOUBLE)) AS discount_pct
    FROM valid_facts WHERE old_price IS NOT NULL AND old_price > current_price GROUP BY 1, 2, 3
)
QUALIFY rank <= 10
