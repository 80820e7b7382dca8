-- Feed-hours of 2024-01-01..2024-01-31 14:00 without a record, for checked providers with a directory.
WITH records AS (
  SELECT regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 3) AS feed,
         CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '\d{8}\.txt')
              THEN CAST(try_strptime(left(regexp_extract(path, '([^/]*)$', 1), 8), '%Y%m%d') AS DATE) END AS log_date,
         path, raw,
         CASE WHEN raw = '' THEN []::VARCHAR[]
              ELSE list_transform(regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                  lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) END AS fields
  FROM (SELECT path, CASE WHEN suffix(raw, chr(13)) THEN raw[1:length(raw) - 1] ELSE raw END AS raw FROM usage_lines)
), providers AS (
  SELECT DISTINCT json_extract_string(raw, '$.provider_name') AS feed FROM provider_registry
  WHERE json_valid(raw) AND json_extract_string(raw, '$.provider_name') IS NOT NULL
), checked AS (
  SELECT feed, CASE WHEN suffix(feed, '_nova') THEN 'nova_compute' ELSE 'cinder_volume' END AS process
  FROM providers
  WHERE suffix(feed, '_nova') OR (suffix(feed, '_cinder') AND NOT contains(feed, 'VMWARE'))
), dirs AS (
  SELECT regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)$', 3) AS feed
  FROM file_inventory WHERE is_dir AND regexp_full_match(path, '/srv/[^/]+/collector/[^/]+/[^/]+')
), expected AS (
  SELECT d.host, d.process, d.feed, CAST(day AS DATE) AS log_date, printf('%02d:00:00', h) AS slot
  FROM dirs d JOIN checked c USING (process, feed),
       generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) t(day),
       generate_series(0, 23) s(h)
  WHERE CAST(day AS DATE) < DATE '2024-01-31' OR h <= 14
), seen AS (
  SELECT DISTINCT host, process, feed, log_date, fields[4] AS slot FROM records WHERE len(fields) >= 4
)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.host = e.host AND s.process = e.process AND s.feed = e.feed
                                      AND s.log_date = e.log_date AND s.slot = e.slot)
