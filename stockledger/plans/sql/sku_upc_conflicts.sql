WITH pairs AS (
  SELECT DISTINCT upper(trim(sku)) AS sku, trim(upc) AS upc FROM item_feed
  WHERE upper(trim(sku)) <> '' AND trim(upc) <> '')
SELECT 'sku_many_upc' AS kind, sku AS key_value, COUNT(*) AS other_count,
       list_sort(list(upc)) AS others
FROM pairs GROUP BY sku HAVING COUNT(*) >= 2
UNION ALL
SELECT 'upc_many_sku', upc, COUNT(*), list_sort(list(sku))
FROM pairs GROUP BY upc HAVING COUNT(*) >= 2
