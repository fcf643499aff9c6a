SELECT transaction_id, batch_id, quantity, unit_price,
       CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(21,2)) AS line_value
FROM txn_feed
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
  AND abs(CAST(quantity AS DECIMAL(18,0)) * unit_price) > 9999999999.99
