SELECT product_daily_id, observed_at, current_price_raw, old_price_raw, price_per_unit_raw,
       status_note, price_format, current_price, old_price, is_on_sale
FROM typed_prices
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_daily_id, observed_at
    ORDER BY current_price ASC NULLS LAST, current_price_raw ASC NULLS LAST, old_price_raw ASC NULLS LAST,
             price_per_unit_raw ASC NULLS LAST, status_note ASC NULLS LAST, price_format ASC NULLS LAST,
             old_price ASC NULLS LAST, is_on_sale ASC NULLS LAST) = 1
