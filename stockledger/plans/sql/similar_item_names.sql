WITH keyed AS (
  SELECT *, upper(trim(sku)) AS nsku FROM item_feed
  WHERE sku IS NOT NULL AND upper(trim(sku)) <> ''),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY nsku
      ORDER BY updated_at DESC NULLS LAST, sku DESC NULLS LAST, upc DESC NULLS LAST,
               product_name DESC NULLS LAST, category DESC NULLS LAST,
               unit_cost DESC NULLS LAST, list_price DESC NULLS LAST,
               weight_kg DESC NULLS LAST, case_pack DESC NULLS LAST,
               currency DESC NULLS LAST, source_system DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY nsku) AS versions
  FROM keyed),
items AS (
  SELECT nsku AS sku, product_name,
         trim(regexp_replace(lower(product_name), '[\s\v\p{Z}]+', ' ', 'g')) AS name
  FROM ranked WHERE rn = 1),
split AS (
  SELECT *, list_distinct([substring(name, i, 3) FOR i IN range(1, greatest(length(name) - 2, 1) + 1)])
            AS parts
  FROM items WHERE name <> ''),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, a.product_name AS name_a, b.product_name AS name_b,
         len(list_intersect(a.parts, b.parts)) AS shared, len(a.parts) + len(b.parts) AS total
  FROM split a JOIN split b ON a.sku < b.sku)
SELECT sku_a, sku_b, name_a, name_b, CAST(shared AS DOUBLE) / (total - shared) AS similarity
FROM pairs WHERE CAST(shared AS DOUBLE) / (total - shared) >= 0.8
