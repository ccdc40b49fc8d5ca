WITH med AS (
    SELECT upc_normalized, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month, vendor,
           median(CAST(current_price * 100 AS BIGINT)::DOUBLE) AS median_cents
    FROM trend_rows WHERE upc_normalized IS NOT NULL GROUP BY 1, 2, 3
)
--end-ctes
SELECT upc_normalized, price_month, arg_min(vendor, (median_cents, vendor)) AS cheapest_vendor,
       CAST(CAST(min(median_cents) AS DECIMAL(20,1)) / 100 AS DECIMAL(11,3)) AS median_price,
       CAST(count(*) AS BIGINT) AS vendors
FROM med GROUP BY 1, 2 HAVING count(*) >= 2
