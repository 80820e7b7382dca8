-- Count and packed text of rate totals per period and account, ordered by rate code then table.
WITH g AS (
  SELECT year, period, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         rtrim(rate_table) AS rate_table,
         sum(resource_units) AS units, sum(money_value) AS money,
         sum(CAST(rate_value * 100000000 AS HUGEINT)) AS s, count(rate_value) AS c
  FROM usage_summary
  GROUP BY ALL
), t AS (
  SELECT *, CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) + c) // (2 * c)) AS DECIMAL(18, 0)) * CAST(0.00000001 AS DECIMAL(18, 8)) END AS rate
  FROM g
)
SELECT year, period, account_code, count(*) AS num_rus,
       string_agg(rate_code || ',' || CAST(CAST(units AS DECIMAL(38, 8)) AS VARCHAR) || ',' || CAST(rate AS VARCHAR)
                  || ',' || CAST(CAST(money AS DECIMAL(38, 2)) AS VARCHAR), ','
                  ORDER BY rate_code, rate_table NULLS FIRST) AS rus
FROM t
GROUP BY ALL
