SELECT h.fiscal_period, COUNT(*) AS matched_rows,
       COUNT(*) FILTER (WHERE strftime(timezone('UTC', t.transaction_date), '%Y-%m')
                              <> h.fiscal_period) AS other_month_rows,
       COUNT(*) FILTER (WHERE strftime(timezone('UTC', t.transaction_date), '%Y-%m')
                              <> h.fiscal_period) / COUNT(*) AS other_month_share
FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id
GROUP BY h.fiscal_period
