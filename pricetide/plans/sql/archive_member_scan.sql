SELECT path,
       list_filter(members, lambda m: lower(m) LIKE '%.csv' AND contains(lower(m), 'product'))[1] AS product_member,
       list_filter(members, lambda m: lower(m) LIKE '%.csv' AND contains(lower(m), 'raw'))[1] AS price_member,
       coalesce(len(list_filter(members, lambda m: lower(m) LIKE '%.csv' AND contains(lower(m), 'product'))) > 0
                AND len(list_filter(members, lambda m: lower(m) LIKE '%.csv' AND contains(lower(m), 'raw'))) > 0, false) AS complete
FROM source_archives
