SELECT 'header_feed' AS table_name, true AS present, true AS readable,
       COUNT(*) AS row_count, COUNT(*) >= 1 AS within_bounds FROM header_feed
UNION ALL SELECT 'txn_feed', true, true, COUNT(*), COUNT(*) >= 1 FROM txn_feed
UNION ALL SELECT 'txn_feed_v2', true, true, COUNT(*), COUNT(*) >= 1 FROM txn_feed_v2
UNION ALL SELECT 'stock_header', true, true, COUNT(*), COUNT(*) >= 1 FROM stock_header
UNION ALL SELECT 'stock_txn', true, true, COUNT(*), COUNT(*) >= 1 FROM stock_txn
UNION ALL SELECT 'item_feed', true, true, COUNT(*), COUNT(*) >= 1 FROM item_feed
