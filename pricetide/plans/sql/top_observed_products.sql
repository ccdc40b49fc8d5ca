SELECT CAST(row_number() OVER (ORDER BY rows DESC, product_daily_id) AS INTEGER) AS rank, product_daily_id, rows,
       rows * 100.0 / total AS pct_rows
FROM (SELECT product_daily_id, CAST(count(*) AS BIGINT) AS rows, sum(count(*)) OVER () AS total FROM stg_prices GROUP BY 1)
WHERE product_daily_id IS NOT NULL
QUALIFY rank <= 20
