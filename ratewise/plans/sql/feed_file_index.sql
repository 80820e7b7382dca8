-- Files directly inside feed directories of the collector and upload areas.
WITH f AS (
  SELECT path, length, modified_at,
         regexp_extract(path, '^/srv/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS area,
         regexp_extract(path, '^/srv/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS process,
         regexp_extract(path, '^/srv/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS feed,
         regexp_extract(path, '^/srv/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 5) AS name
  FROM file_inventory
  WHERE NOT is_dir AND regexp_full_match(path, '/srv/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+')
)
SELECT path, host, area, process, feed, name,
       CASE WHEN regexp_full_match(name, '\d{8}\.txt') THEN CAST(try_strptime(left(name, 8), '%Y%m%d') AS DATE) END AS log_date,
       length, modified_at
FROM f WHERE area IN ('collector', 'upload')
