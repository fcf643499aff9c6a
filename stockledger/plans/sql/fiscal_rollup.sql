SELECT CASE GROUPING(h.fiscal_year, h.fiscal_quarter, h.fiscal_month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       h.fiscal_year, h.fiscal_quarter, h.fiscal_month,
       COUNT(DISTINCT h.inventory_id) AS inventory_count,
       COUNT(t.inventory_id) AS transaction_count,
       CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_inventory_value
FROM stock_header h LEFT JOIN stock_txn t ON h.inventory_id = t.inventory_id
GROUP BY ROLLUP (h.fiscal_year, h.fiscal_quarter, h.fiscal_month)
