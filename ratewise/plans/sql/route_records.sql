-- Every usage line with its route by the prod region names live on its file's date.
WITH rules AS (
  SELECT r.name AS name,
         CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END
           AS go_live
  FROM (SELECT type, unnest(regions) AS r FROM region_rules)
  WHERE type = 'prod'
), lines AS (
  SELECT path, raw,
         CASE WHEN regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '\d{8}\.txt')
              THEN CAST(try_strptime(left(regexp_extract(path, '([^/]*)$', 1), 8), '%Y%m%d') AS DATE) END AS log_date
  FROM usage_lines
)
SELECT path, raw, log_date,
       CASE WHEN EXISTS (SELECT 1 FROM rules WHERE rules.go_live IS NOT NULL AND rules.name IS NOT NULL
                                           AND rules.go_live <= lines.log_date AND contains(lines.raw, rules.name))
            THEN 'prod' ELSE 'non_prod' END AS route
FROM lines
