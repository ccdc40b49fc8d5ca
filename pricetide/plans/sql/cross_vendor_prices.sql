SELECT upc_normalized, price_month, vendors, observations, low_price, high_price,
       CAST(high_price - low_price AS DOUBLE) * 100 / CAST(low_price AS DOUBLE) AS spread_pct
FROM (
    SELECT upc_normalized, CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month,
           CAST(count(DISTINCT vendor) AS BIGINT) AS vendors, CAST(count(*) AS BIGINT) AS observations,
           min(current_price) AS low_price, max(current_price) AS high_price
    FROM trend_rows WHERE upc_normalized IS NOT NULL GROUP BY 1, 2
) WHERE vendors > 1
