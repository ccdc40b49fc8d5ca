SELECT vendor, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month, CAST(count(*) AS BIGINT) AS discounted_rows,
       avg(CAST(old_price - current_price AS DOUBLE) * 100 / CAST(old_price AS DOUBLE)) AS avg_discount_pct,
       max(CAST(old_price - current_price AS DOUBLE) * 100 / CAST(old_price AS DOUBLE)) AS max_discount_pct
FROM valid_facts WHERE old_price IS NOT NULL AND old_price > current_price GROUP BY 1, 2
