-- Region entries in production on 2024-01-15.
WITH e AS (
  SELECT group_no, type, unnest(regions) AS r FROM region_rules
), p AS (
  SELECT group_no, type, r.name AS name,
         CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END
           AS go_live
  FROM e
)
SELECT group_no, type, name, go_live,
       coalesce(type = 'prod' AND go_live IS NOT NULL AND go_live <= DATE '2024-01-15', false) AS is_prod
FROM p
