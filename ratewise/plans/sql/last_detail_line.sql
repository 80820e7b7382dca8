-- Highest matched detail line per summary period, trimmed account and detail record.
SELECT s.year, s.period, rtrim(s.account_code) AS account_code, d.detail_uid, max(d.detail_line) AS detail_line
FROM usage_summary s
JOIN usage_detail d
  ON rtrim(d.account_code) = rtrim(s.account_code) AND rtrim(d.rate_code) = rtrim(s.rate_code)
 AND d.accounting_start = s.accounting_start AND d.accounting_end = s.accounting_end
 AND CAST(d.usage_start AS DATE) = CAST(s.usage_start AS DATE) AND CAST(d.usage_end AS DATE) = CAST(s.usage_end AS DATE)
GROUP BY ALL
