SELECT 'Missing UPC' AS check_name,
       COUNT(*) FILTER (WHERE upc IS NULL OR upc = '') AS issue_count FROM stock_txn
UNION ALL
SELECT 'Negative Quantity', COUNT(*) FILTER (WHERE quantity < 0) FROM stock_txn
UNION ALL
SELECT 'Zero Price', COUNT(*) FILTER (WHERE unit_price <= 0) FROM stock_txn
