-- Month-end extract of 2023/12 (as_of 2024-01-31) filtered by LIKE '%eu-prod%'.
WITH s AS (
  SELECT year, period, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         rtrim(rate_table) AS rate_table, usage_start, usage_end, resource_units, rate_value, money_value,
         accounting_start, accounting_end
  FROM usage_summary
  WHERE year = 2023 AND period = 12
), g AS (
  SELECT year, period, account_code, rate_code, rate_table, sum(resource_units) AS units, sum(money_value) AS money,
         sum(CAST(rate_value * 100000000 AS HUGEINT)) AS rs, count(rate_value) AS rc
  FROM s GROUP BY ALL
), rates AS (
  SELECT year, period, account_code, count(*) AS num_rus,
         string_agg(rate_code || ',' || CAST(CAST(units AS DECIMAL(38, 8)) AS VARCHAR) || ',' ||
                    CAST(CASE WHEN rc > 0 THEN CAST(sign(rs) * ((2 * abs(rs) + rc) // (2 * rc)) AS DECIMAL(18, 0))
                              * CAST(0.00000001 AS DECIMAL(18, 8)) END AS VARCHAR)
                    || ',' || CAST(CAST(money AS DECIMAL(38, 2)) AS VARCHAR), ','
                    ORDER BY rate_code, rate_table NULLS FIRST) AS rus
  FROM g GROUP BY ALL
), span AS (
  SELECT year, period, account_code, min(usage_start) AS usage_start, max(usage_end) AS usage_end FROM s GROUP BY ALL
), last AS (
  SELECT s.year, s.period, s.account_code, d.detail_uid, max(d.detail_line) AS detail_line
  FROM s JOIN usage_detail d
    ON rtrim(d.account_code) = s.account_code AND rtrim(d.rate_code) = s.rate_code
   AND d.accounting_start = s.accounting_start AND d.accounting_end = s.accounting_end
   AND CAST(d.usage_start AS DATE) = CAST(s.usage_start AS DATE) AND CAST(d.usage_end AS DATE) = CAST(s.usage_end AS DATE)
  GROUP BY ALL
), idents AS (
  SELECT i.load_id, i.detail_uid, i.detail_line, count(*) AS num_identifiers,
         string_agg(rtrim(n.ident_name) || ',"' || rtrim(i.ident_value) || '"', ','
                    ORDER BY i.ident_number, rtrim(i.ident_value) NULLS FIRST) AS identifiers
  FROM detail_idents i JOIN ident_names n ON i.ident_number = n.ident_number
  WHERE rtrim(n.ident_name) <> 'ACCOUNT_CODE'
  GROUP BY ALL
)
SELECT l.year, l.period, '"' || l.account_code || '"' AS account_code,
       CAST(sp.usage_start AS DATE) AS usage_start_date, CAST(sp.usage_end AS DATE) AS usage_end_date,
       l.detail_line, r.num_rus, r.rus, i.num_identifiers, i.identifiers
FROM last l
JOIN idents i ON i.detail_uid = l.detail_uid AND i.detail_line = l.detail_line
JOIN rates r ON r.year = l.year AND r.period = l.period AND r.account_code = l.account_code
JOIN span sp ON sp.year = l.year AND sp.period = l.period AND sp.account_code = l.account_code
WHERE i.identifiers LIKE '%eu-prod%'
