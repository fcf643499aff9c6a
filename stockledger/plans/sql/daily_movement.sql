SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day,
       upper(trim(transaction_type)) AS transaction_type,
       COUNT(*) AS transaction_count, SUM(quantity) AS quantity_sum,
       CAST(SUM(total_value) AS DECIMAL(22,2)) AS value_sum
FROM stock_txn
GROUP BY 1, 2
