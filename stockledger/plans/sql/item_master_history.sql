WITH keyed AS (
  SELECT upper(trim(sku)) AS nsku, upc, product_name, category, unit_cost, list_price,
         weight_kg, case_pack, currency, updated_at
  FROM item_feed WHERE sku IS NOT NULL AND upper(trim(sku)) <> ''),
ordered AS (
  SELECT *, row_number() OVER w AS n,
         lag(upc) OVER w AS p1, lag(product_name) OVER w AS p2, lag(category) OVER w AS p3,
         lag(unit_cost) OVER w AS p4, lag(list_price) OVER w AS p5, lag(weight_kg) OVER w AS p6,
         lag(case_pack) OVER w AS p7, lag(currency) OVER w AS p8
  FROM keyed
  WINDOW w AS (PARTITION BY nsku
               ORDER BY updated_at NULLS FIRST, upc NULLS FIRST, product_name NULLS FIRST,
                        category NULLS FIRST, unit_cost NULLS FIRST, list_price NULLS FIRST,
                        weight_kg NULLS FIRST, case_pack NULLS FIRST, currency NULLS FIRST)),
starts AS (
  SELECT * FROM ordered
  WHERE n = 1 OR upc IS DISTINCT FROM p1 OR product_name IS DISTINCT FROM p2
     OR category IS DISTINCT FROM p3 OR unit_cost IS DISTINCT FROM p4
     OR list_price IS DISTINCT FROM p5 OR weight_kg IS DISTINCT FROM p6
     OR case_pack IS DISTINCT FROM p7 OR currency IS DISTINCT FROM p8)
SELECT nsku AS sku,
       CAST(row_number() OVER (PARTITION BY nsku ORDER BY n) AS INT) AS version_no,
       upc, product_name, category,
       TRY_CAST(regexp_replace(unit_cost, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS unit_cost,
       TRY_CAST(regexp_replace(list_price, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS list_price,
       TRY_CAST(regexp_replace(weight_kg, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS weight_kg,
       TRY_CAST(regexp_replace(case_pack, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS case_pack,
       currency, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY nsku ORDER BY n) AS valid_to,
       lead(n) OVER (PARTITION BY nsku ORDER BY n) IS NULL AS is_current
FROM starts
