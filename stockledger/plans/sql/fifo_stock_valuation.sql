WITH t1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_date, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
               product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               total_value NULLS FIRST, transaction_date NULLS FIRST,
               transaction_type NULLS FIRST, updated_date NULLS FIRST,
               created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1),
h1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inventory_id
      ORDER BY created_date, location_id NULLS FIRST, fiscal_period NULLS FIRST,
               fiscal_year NULLS FIRST, fiscal_month NULLS FIRST, fiscal_quarter NULLS FIRST,
               updated_date NULLS FIRST, created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_header WHERE inventory_id IS NOT NULL) WHERE rn = 1),
as_of AS (SELECT max(transaction_date)::DATE AS day FROM stock_txn),
moves AS (
  SELECT h1.location_id, t1.*,
         CASE WHEN upper(trim(transaction_type, E' \t\n\v\f\r')) = 'OUTBOUND'
              THEN -quantity::BIGINT ELSE quantity::BIGINT END AS moved
  FROM t1 JOIN h1 USING (inventory_id), as_of WHERE transaction_date::DATE <= as_of.day),
stock AS (SELECT location_id, sku, sum(moved) AS stock FROM moves GROUP BY 1, 2),
receipts AS (
  SELECT *, sum(moved) OVER (
    PARTITION BY location_id, sku ORDER BY transaction_date DESC, transaction_id DESC
    ROWS UNBOUNDED PRECEDING) - moved AS newer
  FROM moves WHERE moved > 0)
SELECT r.location_id, r.sku, transaction_id, transaction_date,
       least(moved, stock - newer)::BIGINT AS remaining_quantity, unit_price,
       (least(moved, stock - newer)::BIGINT * unit_price)::DECIMAL(22,2) AS remaining_value,
       date_diff('day', transaction_date::DATE, as_of.day)::INT AS age_days
FROM receipts r JOIN stock s
  ON r.location_id IS NOT DISTINCT FROM s.location_id AND r.sku = s.sku, as_of
WHERE newer < stock
