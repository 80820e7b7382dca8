-- Per collector feed and hour of day: days on which the hour has a record
-- (start time exactly HH:00:00), days with any record, and the share.
WITH records AS (
  SELECT regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 1) AS host,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 2) AS process,
         regexp_extract(path, '^/srv/([^/]+)/collector/([^/]+)/([^/]+)/([^/]+)$', 3) AS feed,
         CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '\d{8}\.txt')
              THEN CAST(try_strptime(left(regexp_extract(path, '([^/]*)$', 1), 8), '%Y%m%d') AS DATE) END AS log_date,
         CASE WHEN raw = '' THEN []::VARCHAR[]
              ELSE list_transform(regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                  lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) END AS fields
  FROM (SELECT path, CASE WHEN suffix(raw, chr(13)) THEN raw[1:length(raw) - 1] ELSE raw END AS raw FROM usage_lines)
  WHERE regexp_full_match(path, '/srv/[^/]+/collector/[^/]+/[^/]+/[^/]+')
), located AS (
  SELECT * FROM records WHERE log_date IS NOT NULL
), observed AS (
  SELECT host, process, feed, count(DISTINCT log_date) AS days_observed FROM located GROUP BY ALL
), hits AS (
  SELECT host, process, feed, fields[4] AS slot, count(DISTINCT log_date) AS days_with_records
  FROM located WHERE len(fields) >= 4 AND regexp_full_match(fields[4], '\d\d:00:00') GROUP BY ALL
), grid AS (
  SELECT host, process, feed, days_observed, lpad(CAST(h AS VARCHAR), 2, '0') || ':00:00' AS slot
  FROM (SELECT *, unnest(range(0, 24)) AS h FROM observed)
)
SELECT g.host, g.process, g.feed, g.slot, coalesce(h.days_with_records, 0) AS days_with_records, g.days_observed,
       coalesce(h.days_with_records, 0) / g.days_observed AS share
FROM grid g LEFT JOIN hits h USING (host, process, feed, slot)
