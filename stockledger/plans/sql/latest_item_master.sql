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
  FROM keyed)
SELECT nsku AS sku, upc, product_name, category,
       TRY_CAST(regexp_replace(unit_cost, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS unit_cost,
       TRY_CAST(regexp_replace(list_price, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS list_price,
       TRY_CAST(regexp_replace(weight_kg, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS weight_kg,
       TRY_CAST(regexp_replace(case_pack, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS case_pack,
       currency, updated_at, versions
FROM ranked WHERE rn = 1
