SELECT inventory_id, COUNT(*) AS header_rows
FROM stock_header
WHERE inventory_id IS NOT NULL
  AND inventory_id NOT IN (SELECT inventory_id FROM stock_txn WHERE inventory_id IS NOT NULL)
GROUP BY inventory_id
