-- Summary rows of 2023/12 (the period before 2024-01-31), texts right-trimmed.
SELECT load_id, year, period, rtrim(account_code) AS account_code, usage_start, usage_end,
       rtrim(rate_code) AS rate_code, resource_units, rate_value, money_value,
       accounting_start, accounting_end, rtrim(rate_table) AS rate_table
FROM usage_summary
WHERE year = 2023 AND period = 12
