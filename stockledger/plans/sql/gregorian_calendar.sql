WITH bounds AS (
  SELECT MIN(CAST(timezone('UTC', transaction_date) AS DATE)) AS s,
         MAX(CAST(timezone('UTC', transaction_date) AS DATE)) AS e FROM stock_txn),
days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM bounds, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT calendar_date,
       CAST(year(calendar_date) AS INT) AS fiscal_year,
       CAST(quarter(calendar_date) AS INT) AS fiscal_quarter,
       CAST(month(calendar_date) AS INT) AS fiscal_month,
       CAST((day(calendar_date) - 1) // 7 + 1 AS INT) AS fiscal_week,
       strftime(calendar_date, '%Y-%m') AS fiscal_period,
       CAST(date_trunc('month', calendar_date) AS DATE) AS fiscal_period_start_date,
       last_day(calendar_date) AS fiscal_period_end_date,
       calendar_date = last_day(calendar_date) AS is_month_end,
       calendar_date = last_day(calendar_date) AND month(calendar_date) IN (3, 6, 9, 12)
         AS is_quarter_end,
       calendar_date = last_day(calendar_date) AND month(calendar_date) = 12 AS is_year_end,
       CAST((day(calendar_date) - 1) // 7 + 1 AS INT) AS week_of_month,
       CAST(isodow(calendar_date) AS INT) AS day_of_week,
       dayname(calendar_date) AS day_name,
       monthname(calendar_date) AS month_name,
       'Q' || quarter(calendar_date) AS quarter_name
FROM days
