SELECT CAST(year(d) AS INT) AS fiscal_year, CAST(quarter(d) AS INT) AS fiscal_quarter,
       CAST(month(d) AS INT) AS fiscal_month, COUNT(*) AS transaction_count,
       CAST(SUM(total_value) AS DECIMAL(22,2)) AS total_value,
       CAST(AVG(unit_price) AS DECIMAL(14,6)) AS avg_unit_price
FROM (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS d FROM stock_txn)
WHERE d BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2, 3
