SELECT f.product_key, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       CAST(count(DISTINCT CAST(observed_at AS DATE)) AS BIGINT) AS days_seen,
       CAST(coalesce(any_value(i.daily_ids), 0) AS BIGINT) AS daily_ids
FROM fct_prices f
LEFT JOIN (SELECT product_key, count(DISTINCT product_daily_id) AS daily_ids FROM int_products GROUP BY 1) i
  ON f.product_key = i.product_key
WHERE f.product_key <> '-1'
GROUP BY f.product_key
