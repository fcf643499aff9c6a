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
per_sku AS (
  SELECT sku, CAST(SUM(total_value) AS DECIMAL(22,2)) AS sku_value FROM first_loaded GROUP BY sku),
ranked AS (
  SELECT sku, sku_value,
         CAST(row_number() OVER (ORDER BY sku_value DESC, sku ASC) AS INT) AS value_rank,
         SUM(sku_value) OVER (ORDER BY sku_value DESC, sku ASC ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(sku_value) OVER () AS p
  FROM per_sku WHERE sku_value > 0)
SELECT sku, sku_value, value_rank, CAST(cum AS DOUBLE) / CAST(p AS DOUBLE) AS cum_share,
       CASE WHEN cum <= 0.80 * p THEN 'A' WHEN cum <= 0.95 * p THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL
SELECT sku, sku_value, NULL, NULL, 'C' FROM per_sku WHERE sku_value <= 0 OR sku_value IS NULL
