-- Detail lines stored under two or more loads.
SELECT detail_uid, detail_line, count(DISTINCT load_id) AS n_loads,
       list_sort(list_distinct(list(load_id))) AS load_ids,
       list_sort(list_distinct(list(rtrim(account_code)))) AS accounts
FROM usage_detail
GROUP BY ALL
HAVING count(DISTINCT load_id) >= 2
