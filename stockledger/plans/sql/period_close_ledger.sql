WITH valid AS (
  SELECT transaction_id, received_at, strftime(transaction_date, '%Y-%m') AS month,
         quantity::BIGINT AS quantity, quantity::DECIMAL(10,0) * unit_price AS value,
         row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY received_at, batch_id, inventory_id NULLS FIRST, upc NULLS FIRST,
                    sku NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST,
                    unit_price NULLS FIRST, transaction_date NULLS FIRST,
                    transaction_type NULLS FIRST, source_system NULLS FIRST,
                    raw_data NULLS FIRST) AS n
  FROM txn_feed
  WHERE transaction_id IS NOT NULL AND inventory_id IS NOT NULL AND upc IS NOT NULL
    AND sku IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND transaction_date IS NOT NULL AND transaction_type IS NOT NULL
    AND abs(quantity::DECIMAL(18,0) * unit_price) <= 9999999999.99),
entries AS (
  SELECT received_at, month, quantity, value FROM valid
  UNION ALL
  SELECT later.received_at, old.month, -old.quantity, -old.value
  FROM valid old JOIN valid later
    ON later.transaction_id = old.transaction_id AND later.n = old.n + 1)
SELECT greatest(month, strftime(received_at - INTERVAL 72 HOURS, '%Y-%m')) AS posting_month,
       month AS transaction_month, sum(quantity)::BIGINT AS quantity,
       sum(value)::DECIMAL(22,2) AS value
FROM entries GROUP BY 1, 2 HAVING sum(quantity) <> 0 OR sum(value) <> 0
