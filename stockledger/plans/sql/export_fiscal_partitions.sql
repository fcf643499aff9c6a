SELECT *, strftime(timezone('UTC', transaction_date), '%Y-%m') AS txn_month FROM stock_txn
