WITH bounds AS (
  SELECT MIN(CAST(timezone('UTC', transaction_date) AS DATE)) AS s,
         MAX(CAST(timezone('UTC', transaction_date) AS DATE)) AS e FROM stock_txn),
days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM bounds, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT MIN(calendar_date) AS min_date, MAX(calendar_date) AS max_date,
       COUNT(*) AS total_records, COUNT(DISTINCT year(calendar_date)) AS distinct_years
FROM days
