SELECT h.fiscal_year, h.fiscal_quarter, h.fiscal_month,
       COUNT(DISTINCT h.inventory_id) AS inventory_count,
       COUNT(t.inventory_id) AS transaction_count,
       CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_inventory_value,
       CAST(AVG(t.unit_price) AS DECIMAL(14,6)) AS avg_unit_price
FROM stock_header h LEFT JOIN stock_txn t ON h.inventory_id = t.inventory_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
