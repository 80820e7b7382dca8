-- One row per region entry with its strict yyyy-MM-dd go-live date.
WITH e AS (
  SELECT group_no, type, consolidation, unnest(regions) AS r, generate_subscripts(regions, 1) AS entry_no
  FROM region_rules
)
SELECT group_no, CAST(entry_no AS INTEGER) AS entry_no, type, consolidation, r.name AS name, r.date AS date_text,
       CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END
         AS go_live
FROM e
