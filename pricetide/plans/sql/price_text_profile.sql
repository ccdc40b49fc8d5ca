SELECT current_price_raw AS raw_text, CAST(count(*) AS BIGINT) AS rows, any_value(price_format) AS price_format,
       any_value(current_price) AS parsed_price
FROM typed_prices GROUP BY 1
