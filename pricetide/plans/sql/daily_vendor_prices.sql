SELECT vendor, CAST(observed_at AS DATE) AS price_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(CAST(median(CAST(current_price * 100 AS BIGINT)::DOUBLE) AS DECIMAL(20,1)) / 100 AS DECIMAL(11,3)) AS median_price,
       min(current_price) AS min_price, max(current_price) AS max_price, CAST(count_if(is_on_sale) AS BIGINT) AS on_sale_count
FROM trend_rows GROUP BY 1, 2
