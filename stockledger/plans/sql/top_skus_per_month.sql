WITH per_sku AS (
  SELECT strftime(timezone('UTC', transaction_date), '%Y-%m') AS txn_month, sku,
         CAST(SUM(total_value) AS DECIMAL(22,2)) AS total_value, COUNT(*) AS transaction_count
  FROM stock_txn GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY txn_month
                                    ORDER BY total_value DESC, sku ASC) AS INT) AS rank
  FROM per_sku)
SELECT txn_month, rank, sku, total_value, transaction_count FROM ranked WHERE rank <= 10
