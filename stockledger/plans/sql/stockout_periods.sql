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
moments AS (
  SELECT h1.location_id, t1.sku, t1.transaction_date AS moved_at,
         SUM(CASE WHEN upper(trim(t1.transaction_type)) = 'OUTBOUND' THEN -coalesce(t1.quantity, 0)
                  ELSE coalesce(t1.quantity, 0) END) AS moved
  FROM t1 JOIN h1 USING (inventory_id) WHERE t1.transaction_date IS NOT NULL GROUP BY ALL),
stock AS (
  SELECT *, SUM(moved) OVER w AS stock FROM moments
  WINDOW w AS (PARTITION BY location_id, sku ORDER BY moved_at ROWS UNBOUNDED PRECEDING)),
stretches AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, sku ORDER BY moved_at)
            - row_number() OVER (PARTITION BY location_id, sku, stock <= 0 ORDER BY moved_at) AS stretch,
         lead(moved_at) OVER (PARTITION BY location_id, sku ORDER BY moved_at) AS next_at
  FROM stock)
SELECT location_id, sku, min(moved_at) AS started_at, last(next_at ORDER BY moved_at) AS ended_at,
       CAST(min(stock) AS BIGINT) AS lowest_stock
FROM stretches WHERE stock <= 0 GROUP BY location_id, sku, stretch
