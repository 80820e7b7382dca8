-- Collector feed directories no provider names, and providers no host serves.
WITH dirs AS (
  SELECT path, regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 3) AS feed
  FROM file_inventory WHERE is_dir AND regexp_full_match(path, '/srv/[^/]+/collector/[^/]+/[^/]+')
), names AS (
  SELECT DISTINCT json_extract_string(raw, '$.provider_name') AS feed FROM provider_registry
  WHERE json_valid(raw) AND json_extract_string(raw, '$.provider_name') IS NOT NULL
)
SELECT 'unregistered' AS kind, d.host, d.process, d.feed,
       (SELECT count(*) FROM file_inventory f WHERE NOT f.is_dir AND regexp_extract(f.path, '^(.*)/[^/]*$', 1) = d.path) AS n_files
FROM dirs d WHERE d.feed NOT IN (SELECT feed FROM names)
UNION ALL
SELECT 'unserved', NULL, NULL, n.feed, 0 FROM names n WHERE n.feed NOT IN (SELECT feed FROM dirs)
