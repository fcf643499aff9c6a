WITH pairs AS (
  SELECT h.location_id, h.fiscal_period,
         strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS txn_month, t.total_value
  FROM stock_txn t JOIN stock_header h ON t.inventory_id = h.inventory_id),
by_header AS (
  SELECT location_id, fiscal_period AS period, SUM(total_value) AS hv FROM pairs GROUP BY 1, 2),
by_day AS (
  SELECT location_id, txn_month AS period, SUM(total_value) AS dv FROM pairs GROUP BY 1, 2)
SELECT COALESCE(a.location_id, b.location_id) AS location_id,
       COALESCE(a.period, b.period) AS period,
       CAST(COALESCE(a.hv, 0) AS DECIMAL(22,2)) AS header_value,
       CAST(COALESCE(b.dv, 0) AS DECIMAL(22,2)) AS transaction_day_value,
       CAST(COALESCE(a.hv, 0) - COALESCE(b.dv, 0) AS DECIMAL(23,2)) AS difference
FROM by_header a FULL OUTER JOIN by_day b
  ON a.location_id = b.location_id AND a.period = b.period
