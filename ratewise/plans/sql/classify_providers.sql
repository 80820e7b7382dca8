-- Process and status of each distinct provider name.
WITH p AS (
  SELECT DISTINCT json_extract_string(raw, '$.provider_name') AS provider_name
  FROM provider_registry
  WHERE json_valid(raw) AND json_extract_string(raw, '$.provider_name') IS NOT NULL
)
SELECT provider_name, provider_name AS feed,
       CASE WHEN suffix(provider_name, '_nova') THEN 'nova_compute'
            WHEN suffix(provider_name, '_cinder') AND NOT contains(provider_name, 'VMWARE') THEN 'cinder_volume' END AS process,
       CASE WHEN suffix(provider_name, '_nova') THEN 'checked'
            WHEN suffix(provider_name, '_cinder') AND contains(provider_name, 'VMWARE') THEN 'skipped'
            WHEN suffix(provider_name, '_cinder') THEN 'checked'
            ELSE 'invalid' END AS status
FROM p
