SELECT path, stamp, modified_at, CASE WHEN stamp IS NULL OR stamp = '' THEN 'no_stamp' ELSE 'changed' END AS reason
FROM source_archives a
WHERE stamp IS NULL OR stamp = ''
   OR NOT EXISTS (SELECT 1 FROM load_markers m WHERE m.stamp = a.stamp)
