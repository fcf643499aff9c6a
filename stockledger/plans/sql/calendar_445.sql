WITH bounds AS (
  SELECT MIN(CAST(timezone('UTC', transaction_date) AS DATE)) AS s,
         MAX(CAST(timezone('UTC', transaction_date) AS DATE)) AS e FROM stock_txn),
days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM bounds, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
iso AS (
  SELECT calendar_date, CAST(isoyear(calendar_date) AS INT) AS y,
         CAST(weekofyear(calendar_date) AS INT) AS w FROM days),
p1 AS (SELECT *, least((w - 1) // 13 + 1, 4) AS q FROM iso),
p2 AS (SELECT *, least((w - 13 * (q - 1) - 1) // 4 + 1, 3) AS k FROM p1),
p3 AS (
  SELECT *, 3 * (q - 1) + k AS m, 13 * (q - 1) + 4 * (k - 1) + 1 AS w0,
         CAST(make_date(y, 1, 4) - INTERVAL (isodow(make_date(y, 1, 4)) - 1) DAY
              + INTERVAL ((13 * (q - 1) + 4 * (k - 1)) * 7) DAY AS DATE) AS ps,
         CASE WHEN k < 3 THEN 4
              WHEN 3 * (q - 1) + k = 12 AND weekofyear(make_date(y, 12, 28)) = 53 THEN 6
              ELSE 5 END AS weeks
  FROM p2),
p4 AS (SELECT *, CAST(ps + INTERVAL (weeks * 7 - 1) DAY AS DATE) AS pe FROM p3)
SELECT calendar_date, y AS fiscal_year, CAST(q AS INT) AS fiscal_quarter, CAST(m AS INT) AS fiscal_month,
       w AS fiscal_week, printf('%04d-%02d', y, m) AS fiscal_period,
       ps AS fiscal_period_start_date, pe AS fiscal_period_end_date,
       calendar_date = pe AS is_month_end,
       calendar_date = pe AND m IN (3, 6, 9, 12) AS is_quarter_end,
       calendar_date = pe AND m = 12 AS is_year_end,
       CAST(w - w0 + 1 AS INT) AS week_of_month,
       CAST(isodow(calendar_date) AS INT) AS day_of_week,
       dayname(calendar_date) AS day_name,
       monthname(make_date(2000, CAST(m AS INT), 1)) AS month_name,
       'Q' || q AS quarter_name
FROM p4
