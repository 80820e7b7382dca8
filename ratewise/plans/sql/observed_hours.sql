-- Distinct start times per daily file with line counts.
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
)
SELECT host, process, feed, log_date, fields[4] AS start_time, count(*) AS n_lines, count(DISTINCT raw) AS n_distinct
FROM records WHERE len(fields) >= 4 GROUP BY ALL
