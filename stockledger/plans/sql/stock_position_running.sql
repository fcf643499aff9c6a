WITH first_loaded AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_date, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
               product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               total_value NULLS FIRST, transaction_date NULLS FIRST,
               transaction_type NULLS FIRST, created_date NULLS FIRST, updated_date NULLS FIRST,
               created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1),
daily AS (
  SELECT sku, CAST(timezone('UTC', transaction_date) AS DATE) AS txn_day,
         SUM(quantity) AS net_quantity
  FROM first_loaded GROUP BY 1, 2)
SELECT sku, txn_day, CAST(net_quantity AS BIGINT) AS net_quantity,
       CAST(SUM(net_quantity) OVER (PARTITION BY sku ORDER BY txn_day) AS BIGINT)
         AS running_quantity
FROM daily
