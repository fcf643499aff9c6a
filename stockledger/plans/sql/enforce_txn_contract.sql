WITH v AS (
  SELECT *,
         CASE WHEN abs(CAST(quantity AS DECIMAL(18,0)) * unit_price) <= 9999999999.99
              THEN CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(12,2)) END
           AS total_value,
         list_filter([
           CASE WHEN transaction_id IS NULL THEN 'transaction_id_null' END,
           CASE WHEN inventory_id IS NULL THEN 'inventory_id_null' END,
           CASE WHEN upc IS NULL THEN 'upc_null' END,
           CASE WHEN sku IS NULL THEN 'sku_null' END,
           CASE WHEN quantity IS NULL THEN 'quantity_null' END,
           CASE WHEN unit_price IS NULL THEN 'unit_price_null' END,
           CASE WHEN abs(CAST(quantity AS DECIMAL(18,0)) * unit_price) > 9999999999.99
                THEN 'total_value_overflow' END,
           CASE WHEN transaction_date IS NULL THEN 'transaction_date_null' END,
           CASE WHEN transaction_type IS NULL THEN 'transaction_type_null' END],
           lambda x: x IS NOT NULL) AS broken_rules
  FROM txn_feed)
SELECT *, len(broken_rules) = 0 AS is_valid FROM v
