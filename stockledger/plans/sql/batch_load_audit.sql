WITH loaded AS (SELECT DISTINCT transaction_id FROM stock_txn),
labelled AS (
  SELECT f.*,
         (f.transaction_id IS NOT NULL AND f.inventory_id IS NOT NULL AND f.upc IS NOT NULL
          AND f.sku IS NOT NULL AND f.quantity IS NOT NULL AND f.unit_price IS NOT NULL
          AND f.transaction_date IS NOT NULL AND f.transaction_type IS NOT NULL
          AND abs(CAST(f.quantity AS DECIMAL(18,0)) * f.unit_price) <= 9999999999.99) AS is_valid,
         l.transaction_id IS NOT NULL AS known
  FROM txn_feed f LEFT JOIN loaded l ON f.transaction_id = l.transaction_id),
base AS (
  SELECT batch_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
         COUNT(*) FILTER (WHERE known) AS known_rows
  FROM labelled GROUP BY batch_id),
rep AS (
  SELECT batch_id, SUM(c - 1) AS repeated_rows FROM (
    SELECT batch_id, COUNT(*) AS c FROM txn_feed
    GROUP BY transaction_id, inventory_id, upc, sku, product_name, quantity, unit_price,
             transaction_date, transaction_type, source_system, raw_data, batch_id, received_at) GROUP BY batch_id),
firsts AS (
  SELECT batch_id, COUNT(*) AS new_ids FROM (
    SELECT transaction_id, MIN(batch_id) AS batch_id FROM txn_feed
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
  WHERE transaction_id NOT IN (SELECT transaction_id FROM loaded WHERE transaction_id IS NOT NULL)
  GROUP BY batch_id)
SELECT b.batch_id, b.rows, b.invalid_rows, CAST(COALESCE(r.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       b.known_rows, CAST(COALESCE(n.new_ids, 0) AS BIGINT) AS new_ids
FROM base b LEFT JOIN rep r USING (batch_id) LEFT JOIN firsts n USING (batch_id)
