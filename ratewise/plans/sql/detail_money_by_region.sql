-- Detail money and lines per accounting month and REGION identifier value.
WITH r AS (
  SELECT DISTINCT i.load_id, i.detail_uid, i.detail_line, rtrim(i.ident_value) AS region
  FROM detail_idents i JOIN ident_names n ON i.ident_number = n.ident_number
  WHERE rtrim(n.ident_name) = 'REGION' AND i.ident_value IS NOT NULL
)
SELECT d.accounting_start, r.region, sum(d.money_value) AS money_value, count(*) AS n_lines
FROM usage_detail d JOIN r USING (load_id, detail_uid, detail_line)
GROUP BY ALL
