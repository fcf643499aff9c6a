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
periods AS (
  SELECT fiscal_year, fiscal_quarter, fiscal_month, max(calendar_date) AS last_day
  FROM cal GROUP BY ALL),
moved AS (
  SELECT t1.sku, c.fiscal_year, c.fiscal_month, coalesce(SUM(t1.quantity), 0) AS net,
         coalesce(SUM(t1.quantity) FILTER (upper(trim(t1.transaction_type)) = 'OUTBOUND'), 0) AS outbound
  FROM t1 JOIN cal c ON CAST(timezone('UTC', t1.transaction_date) AS DATE) = c.calendar_date
  WHERE t1.inventory_id IN (SELECT inventory_id FROM h1)
  GROUP BY ALL),
spans AS (
  SELECT sku, min(12 * fiscal_year + fiscal_month) AS a, max(12 * fiscal_year + fiscal_month) AS b
  FROM moved GROUP BY sku),
filled AS (
  SELECT s.sku, p.fiscal_year, p.fiscal_quarter, p.fiscal_month, coalesce(m.net, 0) AS net,
         coalesce(m.outbound, 0) AS outbound
  FROM spans s JOIN periods p ON 12 * p.fiscal_year + p.fiscal_month BETWEEN s.a AND s.b
  LEFT JOIN moved m ON m.sku IS NOT DISTINCT FROM s.sku AND m.fiscal_year = p.fiscal_year
    AND m.fiscal_month = p.fiscal_month),
stock AS (
  SELECT *, SUM(net) OVER (PARTITION BY sku ORDER BY fiscal_year, fiscal_month
                           ROWS UNBOUNDED PRECEDING) AS closing FROM filled)
SELECT sku, fiscal_year, fiscal_quarter, fiscal_month, CAST(outbound AS BIGINT) AS outbound_quantity,
       CAST(closing - net AS BIGINT) AS opening_quantity, CAST(closing AS BIGINT) AS closing_quantity,
       CASE WHEN 2 * closing - net > 0
            THEN CAST(outbound AS DOUBLE) / (CAST(2 * closing - net AS DOUBLE) / 2) END AS turnover
FROM stock
