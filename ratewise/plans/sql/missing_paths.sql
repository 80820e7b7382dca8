-- Absent collector feed directories and absent daily files (2024-01-01..2024-01-31) of checked providers.
WITH providers AS (
  SELECT DISTINCT json_extract_string(raw, '$.provider_name') AS feed FROM provider_registry
  WHERE json_valid(raw) AND json_extract_string(raw, '$.provider_name') IS NOT NULL
), checked AS (
  SELECT feed, CASE WHEN suffix(feed, '_nova') THEN 'nova_compute' ELSE 'cinder_volume' END AS process
  FROM providers WHERE suffix(feed, '_nova') OR (suffix(feed, '_cinder') AND NOT contains(feed, 'VMWARE'))
), hosts AS (
  SELECT DISTINCT regexp_extract(path, '^/srv/([^/]+)', 1) AS host FROM file_inventory
  WHERE regexp_matches(path, '^/srv/[^/]+')
), expected AS (
  SELECT h.host, c.process, c.feed, '/srv/' || h.host || '/collector/' || c.process || '/' || c.feed AS dir
  FROM hosts h, checked c
), dirs AS (SELECT path FROM file_inventory WHERE is_dir), files AS (SELECT path FROM file_inventory WHERE NOT is_dir)
SELECT host, process, feed, 'missing_directory' AS kind, CAST(NULL AS DATE) AS log_date, dir AS path
FROM expected WHERE dir NOT IN (SELECT path FROM dirs)
UNION ALL
SELECT host, process, feed, 'missing_file', CAST(day AS DATE), dir || '/' || strftime(day, '%Y%m%d') || '.txt'
FROM expected, generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) t(day)
WHERE dir IN (SELECT path FROM dirs)
  AND dir || '/' || strftime(day, '%Y%m%d') || '.txt' NOT IN (SELECT path FROM files)
