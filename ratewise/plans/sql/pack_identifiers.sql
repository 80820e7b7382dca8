-- Count and packed name,"value" text of named identifiers per line and load, ACCOUNT_CODE left out.
SELECT i.load_id, i.detail_uid, i.detail_line, count(*) AS num_identifiers,
       string_agg(rtrim(n.ident_name) || ',"' || rtrim(i.ident_value) || '"', ','
                  ORDER BY i.ident_number, rtrim(i.ident_value) NULLS FIRST) AS identifiers
FROM detail_idents i JOIN ident_names n ON i.ident_number = n.ident_number
WHERE rtrim(n.ident_name) <> 'ACCOUNT_CODE'
GROUP BY ALL
