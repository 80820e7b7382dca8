-- Left outer match of summary rows to detail rows on trimmed account and rate, accounting range and usage dates.
SELECT s.year, s.period, s.load_id, rtrim(s.account_code) AS account_code, rtrim(s.rate_code) AS rate_code,
       rtrim(s.rate_table) AS rate_table, s.usage_start, s.usage_end, s.resource_units, s.money_value,
       d.load_id AS detail_load_id, d.detail_uid, d.detail_line, d.usage_start AS detail_usage_start,
       d.resource_units AS detail_units, d.money_value AS detail_money
FROM usage_summary s
LEFT JOIN usage_detail d
  ON rtrim(d.account_code) = rtrim(s.account_code) AND rtrim(d.rate_code) = rtrim(s.rate_code)
 AND d.accounting_start = s.accounting_start AND d.accounting_end = s.accounting_end
 AND CAST(d.usage_start AS DATE) = CAST(s.usage_start AS DATE) AND CAST(d.usage_end AS DATE) = CAST(s.usage_end AS DATE)
