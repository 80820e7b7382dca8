-- Hours covered by each summary row's usage range, one hour steps from the start while not past the end.
SELECT load_id, rtrim(account_code) AS account_code, rtrim(rate_code) AS rate_code, usage_start, usage_end,
       unnest(generate_series(usage_start, usage_end, INTERVAL 1 HOUR)) AS hour_ts
FROM usage_summary
WHERE usage_start < usage_end
