SELECT v.product_key, min(v.vendor) AS vendor, CAST(count(*) AS BIGINT) AS observations,
       min(v.current_price) AS low_price,
       min(v.observed_at) FILTER (WHERE v.current_price = e.lo) AS low_first_at,
       max(v.current_price) AS high_price,
       min(v.observed_at) FILTER (WHERE v.current_price = e.hi) AS high_first_at
FROM valid_facts v JOIN (SELECT product_key, min(current_price) AS lo, max(current_price) AS hi FROM valid_facts GROUP BY 1) e
  ON v.product_key = e.product_key
GROUP BY v.product_key
