-- Summary against detail units and money per accounting month, account and rate code.
WITH s AS (
  SELECT accounting_start, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         sum(resource_units) AS units, sum(money_value) AS money
  FROM usage_summary GROUP BY ALL
), d AS (
  SELECT accounting_start, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         sum(resource_units) AS units, sum(money_value) AS money
  FROM usage_detail GROUP BY ALL
)
SELECT coalesce(s.accounting_start, d.accounting_start) AS accounting_start,
       coalesce(s.account_code, d.account_code) AS account_code, coalesce(s.rate_code, d.rate_code) AS rate_code,
       s.units AS summary_units, d.units AS detail_units, s.units - d.units AS units_diff,
       s.money AS summary_money, d.money AS detail_money, s.money - d.money AS money_diff
FROM s FULL OUTER JOIN d
  ON s.accounting_start = d.accounting_start AND s.account_code = d.account_code AND s.rate_code = d.rate_code
