SELECT 'header_feed' AS table_name, COUNT(*) AS row_count FROM header_feed
UNION ALL SELECT 'txn_feed', COUNT(*) FROM txn_feed
UNION ALL SELECT 'txn_feed_v2', COUNT(*) FROM txn_feed_v2
UNION ALL SELECT 'stock_header', COUNT(*) FROM stock_header
UNION ALL SELECT 'stock_txn', COUNT(*) FROM stock_txn
UNION ALL SELECT 'item_feed', COUNT(*) FROM item_feed
