WITH cal AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) g(d))
SELECT t.transaction_id, c.calendar_date,
       CAST(year(c.calendar_date) AS INT) AS fiscal_year,
       CAST(month(c.calendar_date) AS INT) AS fiscal_month,
       CAST(quarter(c.calendar_date) AS INT) AS fiscal_quarter
FROM stock_txn t JOIN cal c ON CAST(timezone('UTC', t.transaction_date) AS DATE) = c.calendar_date
