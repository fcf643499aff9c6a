SELECT 'header_feed' AS table_name, inventory_id AS key_value, COUNT(*) AS occurrences
FROM header_feed WHERE inventory_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'txn_feed', transaction_id, COUNT(*) FROM txn_feed
WHERE transaction_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_header', inventory_id, COUNT(*) FROM stock_header
WHERE inventory_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_txn', transaction_id, COUNT(*) FROM stock_txn
WHERE transaction_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'item_feed', sku, COUNT(*) FROM item_feed
WHERE sku IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
