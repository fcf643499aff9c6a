WITH t1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_date, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
               product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               total_value NULLS FIRST, transaction_date NULLS FIRST,
               transaction_type NULLS FIRST, created_date NULLS FIRST, updated_date NULLS FIRST,
               created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1)
SELECT f.batch_id, COUNT(*) AS feed_rows,
       CAST(SUM(CAST(f.quantity AS DECIMAL(18,0)) * f.unit_price) AS DECIMAL(38,2)) AS feed_value,
       COUNT(t1.transaction_id) AS loaded_rows,
       CAST(SUM(t1.total_value) AS DECIMAL(38,2)) AS loaded_value
FROM txn_feed f LEFT JOIN t1 ON f.transaction_id = t1.transaction_id
GROUP BY f.batch_id
