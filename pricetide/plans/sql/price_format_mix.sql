SELECT price_format, rows,
       CAST(CAST((rows * 2000 + total) // (2 * total) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(4,1)) AS pct_rows
FROM (SELECT price_format, CAST(count(*) AS BIGINT) AS rows, sum(count(*)) OVER () AS total FROM stg_prices GROUP BY 1)
