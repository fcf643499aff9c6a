SELECT 'header_feed' AS table_name, column_name,
       (SELECT COUNT(*) FROM header_feed) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM header_feed) > 0
            THEN null_count / (SELECT COUNT(*) FROM header_feed) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM header_feed)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'txn_feed' AS table_name, column_name,
       (SELECT COUNT(*) FROM txn_feed) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM txn_feed) > 0
            THEN null_count / (SELECT COUNT(*) FROM txn_feed) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM txn_feed)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'txn_feed_v2' AS table_name, column_name,
       (SELECT COUNT(*) FROM txn_feed_v2) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM txn_feed_v2) > 0
            THEN null_count / (SELECT COUNT(*) FROM txn_feed_v2) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM txn_feed_v2)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'stock_header' AS table_name, column_name,
       (SELECT COUNT(*) FROM stock_header) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM stock_header) > 0
            THEN null_count / (SELECT COUNT(*) FROM stock_header) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM stock_header)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'stock_txn' AS table_name, column_name,
       (SELECT COUNT(*) FROM stock_txn) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM stock_txn) > 0
            THEN null_count / (SELECT COUNT(*) FROM stock_txn) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM stock_txn)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'item_feed' AS table_name, column_name,
       (SELECT COUNT(*) FROM item_feed) AS row_count, null_count,
       CASE WHEN (SELECT COUNT(*) FROM item_feed) > 0
            THEN null_count / (SELECT COUNT(*) FROM item_feed) END AS null_share
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) AS "\0" FROM item_feed)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
