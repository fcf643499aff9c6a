SELECT * FROM (
  SELECT transaction_id, batch_id, upc, quantity, unit_price,
         (upc IS NULL OR upc = '') AS missing_upc,
         COALESCE(quantity < 0, false) AS negative_quantity,
         COALESCE(unit_price <= 0, false) AS nonpositive_price
  FROM txn_feed)
WHERE missing_upc OR negative_quantity OR nonpositive_price
