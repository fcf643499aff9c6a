WITH f AS (
  SELECT DISTINCT transaction_id, inventory_id, upc, sku, product_name, quantity, unit_price,
         transaction_date, transaction_type FROM txn_feed WHERE transaction_id IS NOT NULL),
t AS (
  SELECT DISTINCT transaction_id, inventory_id, upc, sku, product_name, quantity, unit_price,
         transaction_date, transaction_type FROM stock_txn WHERE transaction_id IS NOT NULL),
ids AS (SELECT transaction_id FROM f UNION SELECT transaction_id FROM t),
col_diff AS (
  SELECT ids.transaction_id,
    EXISTS (SELECT inventory_id FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT inventory_id FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT inventory_id FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT inventory_id FROM f WHERE f.transaction_id = ids.transaction_id) AS d1,
    EXISTS (SELECT upc FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT upc FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT upc FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT upc FROM f WHERE f.transaction_id = ids.transaction_id) AS d2,
    EXISTS (SELECT sku FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT sku FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT sku FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT sku FROM f WHERE f.transaction_id = ids.transaction_id) AS d3,
    EXISTS (SELECT product_name FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT product_name FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT product_name FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT product_name FROM f WHERE f.transaction_id = ids.transaction_id) AS d4,
    EXISTS (SELECT quantity FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT quantity FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT quantity FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT quantity FROM f WHERE f.transaction_id = ids.transaction_id) AS d5,
    EXISTS (SELECT unit_price FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT unit_price FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT unit_price FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT unit_price FROM f WHERE f.transaction_id = ids.transaction_id) AS d6,
    EXISTS (SELECT transaction_date FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT transaction_date FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT transaction_date FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT transaction_date FROM f WHERE f.transaction_id = ids.transaction_id) AS d7,
    EXISTS (SELECT transaction_type FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT transaction_type FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT transaction_type FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT transaction_type FROM f WHERE f.transaction_id = ids.transaction_id) AS d8,
    EXISTS (SELECT * FROM f WHERE f.transaction_id = ids.transaction_id
            EXCEPT SELECT * FROM t WHERE t.transaction_id = ids.transaction_id)
    OR EXISTS (SELECT * FROM t WHERE t.transaction_id = ids.transaction_id
               EXCEPT SELECT * FROM f WHERE f.transaction_id = ids.transaction_id) AS drow,
    EXISTS (SELECT 1 FROM f WHERE f.transaction_id = ids.transaction_id) AS in_f,
    EXISTS (SELECT 1 FROM t WHERE t.transaction_id = ids.transaction_id) AS in_t
  FROM ids)
SELECT transaction_id,
       CASE WHEN NOT in_t THEN 'added' WHEN NOT in_f THEN 'removed'
            WHEN NOT drow THEN 'unchanged' ELSE 'changed' END AS status,
       CASE WHEN in_t AND in_f AND drow THEN list_filter([
              CASE WHEN d1 THEN 'inventory_id' END, CASE WHEN d2 THEN 'upc' END,
              CASE WHEN d3 THEN 'sku' END, CASE WHEN d4 THEN 'product_name' END,
              CASE WHEN d5 THEN 'quantity' END, CASE WHEN d6 THEN 'unit_price' END,
              CASE WHEN d7 THEN 'transaction_date' END, CASE WHEN d8 THEN 'transaction_type' END],
              lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM col_diff
