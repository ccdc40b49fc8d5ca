SELECT CASE WHEN t IS NULL THEN 'bad_time' ELSE 'not_newer' END AS reason, CAST(t AS DATE) AS obs_date,
       CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT CASE WHEN regexp_full_match(trim(nowtime, ' '),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN TRY_CAST(trim(nowtime, ' ') AS TIMESTAMP) END AS t
    FROM price_increment
)
WHERE t IS NULL OR t <= (SELECT max(observed_at) FROM typed_prices)
GROUP BY 1, 2
