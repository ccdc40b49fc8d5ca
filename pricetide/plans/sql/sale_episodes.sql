SELECT product_key, min(observed_at) AS start_at, max(observed_at) AS end_at, CAST(count(*) AS BIGINT) AS points
FROM (
    SELECT product_key, observed_at, on_sale,
           sum(CASE WHEN on_sale THEN 0 ELSE 1 END) OVER (PARTITION BY product_key ORDER BY observed_at
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM (SELECT product_key, observed_at, bool_or(is_on_sale) AS on_sale FROM fct_prices
          WHERE product_key <> '-1' GROUP BY 1, 2)
)
WHERE on_sale GROUP BY product_key, grp
