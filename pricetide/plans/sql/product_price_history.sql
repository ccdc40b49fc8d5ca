SELECT product_key, CAST(observed_at AS DATE) AS price_date, min(vendor) AS vendor, CAST(count(*) AS BIGINT) AS observations,
       min(current_price) AS min_price, max(current_price) AS max_price, bool_or(is_on_sale) AS on_sale
FROM valid_facts GROUP BY 1, 2
