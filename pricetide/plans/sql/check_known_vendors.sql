SELECT vendor, CAST(count(*) AS BIGINT) AS row_count
FROM stg_products
WHERE vendor NOT IN ('loblaws', 'voila', 'nofrills', 'metro', 'saveonfoods', 'walmart', 'galleria', 'tandt', 'unknown')
GROUP BY vendor
