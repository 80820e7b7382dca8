-- Earliest usage start and latest usage end per period and trimmed account.
SELECT year, period, rtrim(account_code) AS account_code, min(usage_start) AS usage_start, max(usage_end) AS usage_end
FROM usage_summary
GROUP BY ALL
