SELECT price_month, fact_rows, matched_rows,
       CAST(CAST((matched_rows * 2000 + fact_rows) // (2 * fact_rows) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(4,1)) AS pct_matched
FROM (
    SELECT CAST(date_trunc('month', observed_at) AS TIMESTAMP) AS price_month,
           CAST(count(*) AS BIGINT) AS fact_rows,
           CAST(count_if(product_key <> '-1') AS BIGINT) AS matched_rows
    FROM fct_prices GROUP BY 1
)
