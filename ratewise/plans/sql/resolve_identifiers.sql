-- Identifier values joined to their names; both right-trimmed.
SELECT i.load_id, i.detail_uid, i.detail_line, i.ident_number, rtrim(n.ident_name) AS ident_name,
       rtrim(i.ident_value) AS ident_value
FROM detail_idents i JOIN ident_names n ON i.ident_number = n.ident_number
