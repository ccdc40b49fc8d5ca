SELECT v.product_key, v.observed_at, v.current_price, m.median_cents / 100 AS median_price,
       CAST(v.current_price AS DOUBLE) / (m.median_cents / 100) AS ratio
FROM valid_facts v
JOIN (SELECT product_key, median(CAST(current_price * 100 AS BIGINT)::DOUBLE) AS median_cents
      FROM valid_facts GROUP BY 1 HAVING count(*) >= 5) m ON v.product_key = m.product_key
WHERE CAST(v.current_price * 100 AS BIGINT) > 5 * m.median_cents OR CAST(v.current_price * 100 AS BIGINT) * 5 < m.median_cents
