-- Exact sums and the half-up rounded unweighted mean rate per period, account, rate and table.
WITH g AS (
  SELECT year, period, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         rtrim(rate_table) AS rate_table,
         sum(resource_units) AS resource_units, sum(money_value) AS money_value,
         sum(CAST(rate_value * 100000000 AS HUGEINT)) AS s, count(rate_value) AS c, count(*) AS n_rows
  FROM usage_summary
  GROUP BY ALL
)
SELECT year, period, account_code, rate_code, rate_table,
       CAST(resource_units AS DECIMAL(28, 8)) AS resource_units, CAST(money_value AS DECIMAL(28, 4)) AS money_value,
       CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) + c) // (2 * c)) AS DECIMAL(18, 0)) * CAST(0.00000001 AS DECIMAL(18, 8)) END
         AS rate_value,
       n_rows
FROM g
