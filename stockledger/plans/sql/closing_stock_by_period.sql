WITH t1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_date, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
               product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               total_value NULLS FIRST, transaction_date NULLS FIRST,
               transaction_type NULLS FIRST, created_date NULLS FIRST, updated_date NULLS FIRST,
               created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1),
h1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inventory_id
      ORDER BY created_date, location_id NULLS FIRST, fiscal_period NULLS FIRST,
               fiscal_year NULLS FIRST, fiscal_month NULLS FIRST, fiscal_quarter NULLS FIRST,
               created_date NULLS FIRST, updated_date NULLS FIRST, created_by NULLS FIRST,
               updated_by NULLS FIRST) AS rn
    FROM stock_header WHERE inventory_id IS NOT NULL) WHERE rn = 1),
days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM generate_series(TIMESTAMP '1960-01-01', TIMESTAMP '2110-12-31', INTERVAL 1 DAY) g(d)),
iso AS (
  SELECT calendar_date, CAST(isoyear(calendar_date) AS INT) AS y,
         CAST(weekofyear(calendar_date) AS INT) AS w FROM days),
p1 AS (SELECT *, least((w - 1) // 13 + 1, 4) AS q FROM iso),
p2 AS (SELECT *, least((w - 13 * (q - 1) - 1) // 4 + 1, 3) AS k FROM p1),
cal AS (
  SELECT calendar_date, y AS fiscal_year, CAST(q AS INT) AS fiscal_quarter,
         CAST(3 * (q - 1) + k AS INT) AS fiscal_month,
         CAST(make_date(y, 1, 4) - INTERVAL (isodow(make_date(y, 1, 4)) - 1) DAY
              + INTERVAL ((13 * (q - 1) + 4 * (k - 1)) * 7) DAY
              + INTERVAL ((CASE WHEN k < 3 THEN 4
                                WHEN 3 * (q - 1) + k = 12
                                     AND weekofyear(make_date(y, 12, 28)) = 53 THEN 6
                                ELSE 5 END) * 7 - 1) DAY AS DATE) AS fiscal_period_end_date
  FROM p2),
moved AS (
  SELECT h1.location_id, t1.sku, c.fiscal_year, c.fiscal_quarter, c.fiscal_month,
         c.fiscal_period_end_date, SUM(t1.quantity) AS net_quantity,
         CAST(SUM(t1.total_value) AS DECIMAL(22,2)) AS net_value
  FROM t1 JOIN cal c ON CAST(timezone('UTC', t1.transaction_date) AS DATE) = c.calendar_date
          JOIN h1 ON t1.inventory_id = h1.inventory_id
  GROUP BY 1, 2, 3, 4, 5, 6),
periods AS (SELECT DISTINCT fiscal_year, fiscal_quarter, fiscal_month, fiscal_period_end_date FROM cal),
spans AS (
  SELECT location_id, sku, min(fiscal_period_end_date) AS a, max(fiscal_period_end_date) AS b
  FROM moved GROUP BY ALL),
filled AS (
  SELECT s.location_id, s.sku, p.*, coalesce(m.net_quantity, 0) AS net_quantity,
         CAST(coalesce(m.net_value, 0) AS DECIMAL(22,2)) AS net_value
  FROM spans s JOIN periods p ON p.fiscal_period_end_date BETWEEN s.a AND s.b
  LEFT JOIN moved m ON m.location_id IS NOT DISTINCT FROM s.location_id
    AND m.sku IS NOT DISTINCT FROM s.sku AND m.fiscal_period_end_date = p.fiscal_period_end_date)
SELECT *, CAST(SUM(net_quantity) OVER w AS BIGINT) AS closing_quantity,
       CAST(SUM(net_value) OVER w AS DECIMAL(32,2)) AS closing_value
FROM filled
WINDOW w AS (PARTITION BY location_id, sku ORDER BY fiscal_year, fiscal_quarter, fiscal_month
             ROWS UNBOUNDED PRECEDING)
