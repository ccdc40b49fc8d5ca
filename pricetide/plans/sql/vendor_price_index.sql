WITH med AS (
    SELECT vendor, product_key, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month,
           median(CAST(current_price * 100 AS BIGINT)::DOUBLE) AS median_cents
    FROM trend_rows GROUP BY 1, 2, 3
),
matched AS (
    SELECT c.vendor, c.price_month, count(*) AS matched_products, avg(ln(c.median_cents / p.median_cents)) AS mean_log
    FROM med c JOIN med p ON c.vendor = p.vendor AND c.product_key = p.product_key
     AND p.price_month = c.price_month - INTERVAL 1 MONTH
    GROUP BY 1, 2
),
months AS (
    SELECT vendor, first_month, CAST(m AS TIMESTAMP) AS price_month
    FROM (SELECT vendor, min(price_month) AS first_month, max(price_month) AS last_month FROM med GROUP BY 1),
         LATERAL (SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS m)
)
--end-ctes
SELECT vendor, price_month,
       CAST(CASE WHEN price_month = first_month THEN 0 ELSE coalesce(matched_products, 0) END AS BIGINT) AS matched_products,
       100.0 * exp(sum(CASE WHEN price_month = first_month THEN 0.0 ELSE coalesce(mean_log, 0.0) END)
                   OVER (PARTITION BY vendor ORDER BY price_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM months LEFT JOIN matched USING (vendor, price_month)
