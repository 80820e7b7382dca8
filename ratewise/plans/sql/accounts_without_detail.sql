-- Accounts of 2023/12 without extract rows, with the reason and their summary rows and money.
WITH s AS (
  SELECT year, period, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code, usage_start, usage_end,
         money_value, accounting_start, accounting_end
  FROM usage_summary WHERE year = 2023 AND period = 12
), last AS (
  SELECT s.year, s.period, s.account_code, d.detail_uid, max(d.detail_line) AS detail_line
  FROM s JOIN usage_detail d
    ON rtrim(d.account_code) = s.account_code AND rtrim(d.rate_code) = s.rate_code
   AND d.accounting_start = s.accounting_start AND d.accounting_end = s.accounting_end
   AND CAST(d.usage_start AS DATE) = CAST(s.usage_start AS DATE) AND CAST(d.usage_end AS DATE) = CAST(s.usage_end AS DATE)
  GROUP BY ALL
), kept AS (
  SELECT DISTINCT l.year, l.period, l.account_code
  FROM last l
  WHERE EXISTS (SELECT 1 FROM detail_idents i JOIN ident_names n ON i.ident_number = n.ident_number
                WHERE i.detail_uid = l.detail_uid AND i.detail_line = l.detail_line
                  AND rtrim(n.ident_name) <> 'ACCOUNT_CODE')
), accounts AS (
  SELECT year, period, account_code, count(*) AS n_summary_rows, CAST(sum(money_value) AS DECIMAL(28, 4)) AS money_value
  FROM s GROUP BY ALL
)
SELECT a.year, a.period, a.account_code,
       CASE WHEN EXISTS (SELECT 1 FROM last l WHERE l.year = a.year AND l.period = a.period
                                            AND l.account_code = a.account_code)
            THEN 'no_identifiers' ELSE 'no_detail' END AS reason,
       a.n_summary_rows, a.money_value
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.year = a.year AND k.period = a.period AND k.account_code = a.account_code)
