WITH med AS (
    SELECT upc_normalized, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month, vendor,
           median(CAST(current_price * 100 AS BIGINT)::DOUBLE) AS median_cents
    FROM trend_rows WHERE upc_normalized IS NOT NULL GROUP BY 1, 2, 3
)
--end-ctes
SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, a.price_month, CAST(count(*) AS BIGINT) AS shared_upcs,
       median(a.median_cents / b.median_cents) AS median_ratio
FROM med a JOIN med b ON a.upc_normalized = b.upc_normalized AND a.price_month = b.price_month AND a.vendor < b.vendor
GROUP BY 1, 2, 3
