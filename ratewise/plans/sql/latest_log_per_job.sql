-- Newest XML log per job log directory (ties: greatest path) and the number of logs.
WITH c AS (
  SELECT regexp_extract(path, '^/srv/([^/]+)/jobrunner/logs/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/jobrunner/logs/([^/]+)/([^/]+)$', 2) AS job_id,
         path, modified_at
  FROM file_inventory
  WHERE NOT is_dir AND regexp_full_match(path, '/srv/[^/]+/jobrunner/logs/[^/]+/[^/]+') AND suffix(path, '.xml')
)
SELECT host, job_id, arg_max(path, (modified_at, path)) AS path, max(modified_at) AS modified_at, count(*) AS n_logs
FROM c GROUP BY ALL
