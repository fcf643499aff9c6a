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
    FROM stock_header WHERE inventory_id IS NOT NULL) WHERE rn = 1)
SELECT h1.location_id, t1.sku, SUM(t1.quantity) AS quantity_on_hand,
       CAST(SUM(t1.total_value) AS DECIMAL(22,2)) AS value_on_hand,
       MAX(t1.transaction_date) AS last_movement
FROM t1 JOIN h1 ON t1.inventory_id = h1.inventory_id
GROUP BY 1, 2
