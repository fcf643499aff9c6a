WITH keyed AS (
  SELECT *, upper(trim(sku)) AS nsku,
         TRY_CAST(regexp_replace(list_price, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS lp
  FROM item_feed WHERE sku IS NOT NULL AND upper(trim(sku)) <> ''),
seq AS (
  SELECT *, row_number() OVER w AS n, lag(lp) OVER w AS previous_price
  FROM keyed
  WINDOW w AS (PARTITION BY nsku
               ORDER BY updated_at NULLS FIRST, sku NULLS FIRST, upc NULLS FIRST,
                        product_name NULLS FIRST, category NULLS FIRST, unit_cost NULLS FIRST,
                        list_price NULLS FIRST, weight_kg NULLS FIRST, case_pack NULLS FIRST,
                        currency NULLS FIRST, source_system NULLS FIRST))
SELECT nsku AS sku, updated_at, previous_price, lp AS list_price,
       CASE WHEN CAST(previous_price AS DOUBLE) <> 0
            THEN (CAST(lp AS DOUBLE) - CAST(previous_price AS DOUBLE))
                 / CAST(previous_price AS DOUBLE) * 100 END AS change_pct
FROM seq
WHERE n > 1 AND lp IS DISTINCT FROM previous_price
