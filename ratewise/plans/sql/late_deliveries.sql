-- Daily files of the consolidation jobs changed more than two hours after
-- the end of their day (midnight UTC after the file's date).
WITH f AS (
  SELECT path, modified_at,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)/([^/]+)$', 3) AS feed,
         regexp_extract(path, '^/srv/([^/]+)/upload/([^/]+)/([^/]+)/([^/]+)$', 4) AS name
  FROM file_inventory
  WHERE NOT is_dir AND regexp_full_match(path, '/srv/[^/]+/upload/[^/]+/[^/]+/[^/]+')
), d AS (
  SELECT *, CASE WHEN regexp_full_match(name, '\d{8}\.txt')
                 THEN CAST(try_strptime(left(name, 8), '%Y%m%d') AS DATE) END AS log_date
  FROM f
  WHERE process IN ('consolidation_backups', 'consolidation_cinder_volume', 'consolidation_nova_compute')
), t AS (
  SELECT host, process, feed, log_date, path, modified_at,
         CAST(floor(epoch(modified_at)) AS BIGINT)
           - CAST(epoch(CAST(log_date + INTERVAL 1 DAY AS TIMESTAMP)) AS BIGINT) AS delay_seconds
  FROM d WHERE log_date IS NOT NULL AND modified_at IS NOT NULL
)
SELECT * FROM t WHERE delay_seconds > 7200
