WITH keyed AS (
  SELECT *, upper(trim(sku)) AS nsku FROM item_feed
  WHERE sku IS NOT NULL AND upper(trim(sku)) <> ''),
latest AS (
  SELECT nsku, category FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nsku
      ORDER BY updated_at DESC NULLS LAST, sku DESC NULLS LAST, upc DESC NULLS LAST,
               product_name DESC NULLS LAST, category DESC NULLS LAST,
               unit_cost DESC NULLS LAST, list_price DESC NULLS LAST,
               weight_kg DESC NULLS LAST, case_pack DESC NULLS LAST,
               currency DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1)
SELECT l.category, strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS txn_month,
       COUNT(*) AS transaction_count, CAST(SUM(t.total_value) AS DECIMAL(22,2)) AS total_value
FROM stock_txn t LEFT JOIN latest l ON upper(trim(t.sku)) = l.nsku
GROUP BY 1, 2
