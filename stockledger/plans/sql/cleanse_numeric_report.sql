WITH v AS (
  SELECT 'unit_cost' AS column_name, unit_cost AS raw FROM item_feed
  UNION ALL SELECT 'list_price', list_price FROM item_feed
  UNION ALL SELECT 'weight_kg', weight_kg FROM item_feed
  UNION ALL SELECT 'case_pack', case_pack FROM item_feed),
p AS (
  SELECT column_name, raw, regexp_replace(raw, '[^0-9.-]', '', 'g') AS stripped,
         TRY_CAST(regexp_replace(raw, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS parsed
  FROM v)
SELECT column_name, COUNT(*) AS total_count,
       COUNT(*) FILTER (WHERE raw IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE parsed IS NOT NULL AND length(stripped) = length(raw)) AS clean_count,
       COUNT(*) FILTER (WHERE parsed IS NOT NULL AND length(stripped) <> length(raw))
         AS repaired_count,
       COUNT(*) FILTER (WHERE raw IS NOT NULL AND parsed IS NULL) AS failed_count
FROM p GROUP BY column_name
