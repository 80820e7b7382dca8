-- Month-end billing extract written as a Spark SQL report with common table
-- expressions: charges of one billing period per account, with packed rate
-- totals, usage span and the identifiers of each detail record's last
-- matched line. Named parameters: :year, :period, :pattern.
WITH summary AS (
  SELECT year, period, RTRIM(account_code) AS account_code, RTRIM(rate_code) AS rate_code,
         RTRIM(rate_table) AS rate_table, usage_start, usage_end, resource_units, rate_value,
         money_value, accounting_start, accounting_end
  FROM usage_summary
  WHERE year = :year AND period = :period
),
rate_totals AS (
  SELECT year, period, account_code, rate_code, rate_table,
         SUM(resource_units) AS units, SUM(money_value) AS money,
         CAST(ROUND(SUM(rate_value) / COUNT(rate_value), 8) AS DECIMAL(18, 8)) AS rate
  FROM summary
  GROUP BY year, period, account_code, rate_code, rate_table
),
packed_rates AS (
  SELECT year, period, account_code, COUNT(*) AS num_rus,
         LISTAGG(CONCAT(rate_code, ',', CAST(CAST(units AS DECIMAL(38, 8)) AS STRING), ',',
                        CAST(rate AS STRING), ',', CAST(CAST(money AS DECIMAL(38, 2)) AS STRING)), ',')
           WITHIN GROUP (ORDER BY rate_code, rate_table NULLS FIRST) AS rus
  FROM rate_totals
  GROUP BY year, period, account_code
),
span AS (
  SELECT year, period, account_code, MIN(usage_start) AS usage_start, MAX(usage_end) AS usage_end
  FROM summary
  GROUP BY year, period, account_code
),
match_keys AS (
  SELECT DISTINCT year, period, account_code, rate_code, accounting_start, accounting_end,
         TO_DATE(usage_start) AS start_day, TO_DATE(usage_end) AS end_day
  FROM summary
),
last_line AS (
  SELECT k.year, k.period, k.account_code, d.detail_uid, MAX(d.detail_line) AS detail_line
  FROM match_keys k
  JOIN usage_detail d
    ON RTRIM(d.account_code) = k.account_code AND RTRIM(d.rate_code) = k.rate_code
   AND d.accounting_start = k.accounting_start AND d.accounting_end = k.accounting_end
   AND TO_DATE(d.usage_start) = k.start_day AND TO_DATE(d.usage_end) = k.end_day
  GROUP BY k.year, k.period, k.account_code, d.detail_uid
),
idents AS (
  SELECT i.load_id, i.detail_uid, i.detail_line, COUNT(*) AS num_identifiers,
         LISTAGG(CONCAT(RTRIM(n.ident_name), ',"', RTRIM(i.ident_value), '"'), ',')
           WITHIN GROUP (ORDER BY i.ident_number, RTRIM(i.ident_value) NULLS FIRST) AS identifiers
  FROM detail_idents i
  JOIN ident_names n ON i.ident_number = n.ident_number
  WHERE RTRIM(n.ident_name) <> 'ACCOUNT_CODE'
  GROUP BY i.load_id, i.detail_uid, i.detail_line
)
SELECT l.year, l.period, CONCAT('"', l.account_code, '"') AS account_code,
       TO_DATE(s.usage_start) AS usage_start_date, TO_DATE(s.usage_end) AS usage_end_date,
       l.detail_line, r.num_rus, r.rus, i.num_identifiers, i.identifiers
FROM last_line l
JOIN idents i ON i.detail_uid = l.detail_uid AND i.detail_line = l.detail_line
JOIN packed_rates r ON r.year = l.year AND r.period = l.period AND r.account_code = l.account_code
JOIN span s ON s.year = l.year AND s.period = l.period AND s.account_code = l.account_code
WHERE i.identifiers LIKE :pattern
ORDER BY year, period, account_code, usage_start_date, usage_end_date, detail_line, identifiers
