-- Provider name of each registry line and whether the line is valid JSON.
SELECT line_no,
       CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.provider_name') = 'VARCHAR'
            THEN json_extract_string(raw, '$.provider_name') END AS provider_name,
       coalesce(json_valid(raw), false) AS parsed
FROM provider_registry
