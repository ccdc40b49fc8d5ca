SELECT upc_normalized, CAST(count(DISTINCT upc) AS BIGINT) AS raw_forms, CAST(count(DISTINCT vendor) AS BIGINT) AS vendors,
       CAST(count(DISTINCT product_key) AS BIGINT) AS products, max(length(upc)) > 13 AS truncated
FROM int_products WHERE upc IS NOT NULL GROUP BY 1
HAVING count(DISTINCT upc) > 1 OR count(DISTINCT vendor) > 1
