SELECT h.location_id, strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS txn_month,
       COUNT(*) AS transaction_count, SUM(t.quantity) AS quantity_sum,
       CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_value
FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id
GROUP BY 1, 2
