SELECT t.transaction_id, t.inventory_id, h.location_id, t.transaction_date, t.total_value
FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id
