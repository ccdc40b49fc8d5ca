SELECT product_id, nowtime, current_price, old_price, price_per_unit, other
FROM price_increment
WHERE (SELECT max(observed_at) FROM typed_prices) IS NULL
   OR CASE WHEN regexp_full_match(trim(nowtime, ' '),
               '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
           THEN TRY_CAST(trim(nowtime, ' ') AS TIMESTAMP) END > (SELECT max(observed_at) FROM typed_prices)
