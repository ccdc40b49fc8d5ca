SELECT
    product_daily_id, observed_at, current_price_raw, old_price_raw, price_per_unit_raw, status_note,
    -- The first rule whose text occurs, in any case; then whether it reads as money.
    coalesce(
        (SELECT arg_min(label, place)
         FROM (VALUES (1, '/lb', 'unit_price'), (2, '/%g', 'unit_price'), (3, '/$', 'multi_buy'),
                      (4, 'for', 'multi_buy'), (5, 'avg', 'estimated'), (6, 'ea', 'estimated')) rules(place, part, label)
         WHERE lower(current_price_raw) LIKE '%' || part || '%'),
        if(current_price IS NULL, 'other', 'plain_price')) AS price_format,
    current_price, old_price, old_price_raw IS NOT NULL AS is_on_sale
FROM (
    SELECT *,
        TRY_CAST(replace(replace(current_price_raw, '$', ''), ',', '') AS DECIMAL(10,2)) AS current_price,
        TRY_CAST(replace(replace(old_price_raw, '$', ''), ',', '') AS DECIMAL(10,2)) AS old_price
    FROM (
        SELECT
            trim(product_id, ' ') AS product_daily_id,
            CASE WHEN regexp_full_match(trim(nowtime, ' '),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                 THEN TRY_CAST(trim(nowtime, ' ') AS TIMESTAMP) END AS observed_at,
            nullif(trim(current_price, ' '), '') AS current_price_raw,
            nullif(trim(old_price, ' '), '') AS old_price_raw,
            nullif(trim(price_per_unit, ' '), '') AS price_per_unit_raw,
            nullif(trim(other, ' '), '') AS status_note
        FROM price_observations
    )
)
