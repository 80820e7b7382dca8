-- Size, lines, distinct lines, unreadable and incomplete records per listed daily usage file.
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
), files AS (
  SELECT path, length,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/(\d{8})\.txt$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/(\d{8})\.txt$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/(\d{8})\.txt$', 3) AS feed,
         CAST(try_strptime(regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/(\d{8})\.txt$', 4), '%Y%m%d') AS DATE) AS log_date
  FROM file_inventory
  WHERE NOT is_dir AND regexp_full_match(path, '/srv/[^/]+/collector/[^/]+/[^/]+/\d{8}\.txt')
), stats AS (
  SELECT path, count(*) AS n_lines, count(DISTINCT raw) AS n_distinct,
         count(*) FILTER (WHERE len(fields) < 4) AS n_unreadable,
         count(*) FILTER (WHERE len(fields) >= 4 AND len(list_filter(['ActionInProgress', 'NetworkZone', 'TemplateName'], lambda n: NOT list_contains(fields, n))) > 0) AS n_missing_metadata
  FROM records GROUP BY ALL
)
SELECT f.host, f.process, f.feed, f.log_date, f.length, coalesce(s.n_lines, 0) AS n_lines,
       coalesce(s.n_distinct, 0) AS n_distinct, coalesce(s.n_unreadable, 0) AS n_unreadable,
       coalesce(s.n_missing_metadata, 0) AS n_missing_metadata
FROM files f LEFT JOIN stats s USING (path)
WHERE f.log_date IS NOT NULL
