-- Per billing period, account and rate code: this month's units and money
-- beside the previous calendar month's, zero for a side with no rows, for the
-- periods present in the summary.
WITH t AS (
  SELECT year * 12 + period - 1 AS m, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code,
         CAST(sum(resource_units) AS DECIMAL(28, 8)) AS u, CAST(sum(money_value) AS DECIMAL(28, 4)) AS v
  FROM usage_summary GROUP BY ALL
), p AS (
  SELECT m + 1 AS m, account_code, rate_code, u, v FROM t
), j AS (
  SELECT coalesce(t.m, p.m) AS m,
         coalesce(t.account_code, p.account_code) AS account_code,
         coalesce(t.rate_code, p.rate_code) AS rate_code,
         CASE WHEN t.m IS NULL THEN 0 ELSE t.u END AS u,
         CASE WHEN t.m IS NULL THEN 0 ELSE t.v END AS v,
         CASE WHEN p.m IS NULL THEN 0 ELSE p.u END AS pu,
         CASE WHEN p.m IS NULL THEN 0 ELSE p.v END AS pv
  FROM t FULL OUTER JOIN p ON t.m = p.m AND t.account_code = p.account_code AND t.rate_code = p.rate_code
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS period, account_code, rate_code,
       u AS resource_units, v AS money_value, pu AS previous_units, pv AS previous_money,
       u - pu AS units_change, v - pv AS money_change
FROM j WHERE m IN (SELECT m FROM t)
