SELECT vendor, day_name, is_weekend, rows, on_sale_rows,
       CAST(CAST((on_sale_rows * 2000 + rows) // (2 * rows) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(4,1)) AS pct_on_sale
FROM (
    SELECT f.vendor, d.day_name, d.is_weekend, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(f.is_on_sale) AS BIGINT) AS on_sale_rows
    FROM enriched_facts f JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.vendor <> 'unknown' GROUP BY 1, 2, 3
)
