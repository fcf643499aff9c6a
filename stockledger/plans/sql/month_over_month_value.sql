WITH lpv AS (
  SELECT h.location_id, strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS txn_month,
         CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_value
  FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id
  GROUP BY 1, 2)
SELECT a.location_id, a.txn_month, a.total_value, b.total_value AS previous_value,
       CAST(a.total_value - b.total_value AS DECIMAL(23,2)) AS change
FROM lpv a LEFT JOIN lpv b
  ON a.location_id = b.location_id
 AND b.txn_month = strftime(CAST(a.txn_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
