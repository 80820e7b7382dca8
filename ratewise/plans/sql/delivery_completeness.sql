-- Expected, delivered, empty and missing days per host, job and feed.
SELECT e.host, e.process, e.feed, CAST(count(*) AS INTEGER) AS expected_days,
       CAST(count(f.path) AS INTEGER) AS delivered_days, CAST(count(*) FILTER (WHERE f.length = 0) AS INTEGER) AS empty_days,
       CAST(count(*) - count(f.path) AS INTEGER) AS missing_days
FROM (WITH feeds AS (
  SELECT regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)$', 3) AS feed
  FROM file_inventory WHERE is_dir AND regexp_full_match(path, '/srv/[^/]+/upload/[^/]+/[^/]+')
)
SELECT host, process, feed, CAST(day AS DATE) AS log_date,
       '/srv/' || host || '/upload/' || process || '/' || feed || '/' || strftime(day, '%Y%m%d') || '.txt' AS path
FROM feeds, generate_series(DATE '2024-01-01', DATE '2024-01-30', INTERVAL 1 DAY) t(day)
WHERE process IN ('consolidation_backups', 'consolidation_cinder_volume', 'consolidation_nova_compute')) e
LEFT JOIN (SELECT path, length FROM file_inventory WHERE NOT is_dir) f ON f.path = e.path
GROUP BY ALL
