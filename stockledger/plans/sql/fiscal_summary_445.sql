WITH days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) g(d)),
iso AS (
  SELECT calendar_date, CAST(isoyear(calendar_date) AS INT) AS y,
         CAST(weekofyear(calendar_date) AS INT) AS w FROM days),
parts AS (
  SELECT *, least((w - 1) // 13 + 1, 4) AS q FROM iso),
parts2 AS (
  SELECT *, least((w - 13 * (q - 1) - 1) // 4 + 1, 3) AS k FROM parts),
cal AS (
  SELECT calendar_date, y AS fiscal_year, q AS fiscal_quarter, 3 * (q - 1) + k AS fiscal_month,
         CAST(make_date(y, 1, 4) - INTERVAL (isodow(make_date(y, 1, 4)) - 1) DAY
              + INTERVAL ((13 * (q - 1) + 4 * (k - 1)) * 7) DAY AS DATE) AS ps,
         CASE WHEN k < 3 THEN 4
              WHEN 3 * (q - 1) + k = 12 AND weekofyear(make_date(y, 12, 28)) = 53 THEN 6
              ELSE 5 END AS weeks
  FROM parts2)
SELECT CAST(c.fiscal_year AS INT) AS fiscal_year, CAST(c.fiscal_quarter AS INT) AS fiscal_quarter,
       CAST(c.fiscal_month AS INT) AS fiscal_month, c.ps AS fiscal_period_start_date,
       CAST(c.ps + INTERVAL (c.weeks * 7 - 1) DAY AS DATE) AS fiscal_period_end_date,
       COUNT(*) AS transaction_count, CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_value,
       CAST(AVG(t.unit_price) AS DECIMAL(14,6)) AS avg_unit_price
FROM stock_txn t JOIN cal c ON CAST(timezone('UTC', t.transaction_date) AS DATE) = c.calendar_date
GROUP BY 1, 2, 3, 4, 5
