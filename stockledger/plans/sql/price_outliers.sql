WITH priced AS (SELECT * FROM stock_txn WHERE unit_price > 0),
med AS (
  SELECT sku, CAST(median(unit_price) AS DECIMAL(11,3)) AS sku_median
  FROM priced GROUP BY sku)
SELECT p.transaction_id, p.sku, p.unit_price, m.sku_median,
       CAST(p.unit_price - m.sku_median AS DOUBLE) / CAST(m.sku_median AS DOUBLE) AS deviation
FROM priced p JOIN med m ON p.sku = m.sku
WHERE abs(p.unit_price - m.sku_median) > m.sku_median * 0.5
