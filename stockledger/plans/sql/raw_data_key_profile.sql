WITH payloads AS (
  SELECT 'header_feed' AS table_name, raw_data FROM header_feed
  UNION ALL SELECT 'txn_feed', raw_data FROM txn_feed),
labelled AS (
  SELECT table_name,
         CASE WHEN raw_data IS NULL THEN ['#null']
              WHEN NOT COALESCE(json_valid(raw_data), false)
                   OR json_type(raw_data) <> 'OBJECT' THEN ['#invalid']
              ELSE list_distinct(json_keys(raw_data)) END AS keys
  FROM payloads)
SELECT table_name, json_key, COUNT(*) AS row_count
FROM (SELECT table_name, unnest(keys) AS json_key FROM labelled)
GROUP BY 1, 2
