-- Rows, accounts, units, money, null money and late rows per billing period.
SELECT year, period, count(*) AS n_rows, count(DISTINCT rtrim(account_code)) AS n_accounts,
       sum(resource_units) AS resource_units, sum(money_value) AS money_value,
       count(*) FILTER (WHERE money_value IS NULL) AS n_null_money,
       count(*) FILTER (WHERE CAST(usage_start AS DATE) < accounting_start) AS n_late
FROM usage_summary
GROUP BY ALL
