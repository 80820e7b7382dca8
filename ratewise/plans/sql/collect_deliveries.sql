-- Delivered daily files of the month with their place in the collector store.
SELECT e.host, e.process, e.feed, e.log_date, e.path AS source_path,
       '/collected/' || e.host || '/' || e.process || '/' || e.feed || '/' || strftime(e.log_date, '%Y%m%d') || '.txt' AS target_path,
       f.length, f.modified_at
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
JOIN file_inventory f ON NOT f.is_dir AND f.path = e.path
