SELECT sku, updated_at,
       TRY_CAST(regexp_replace(unit_cost, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS unit_cost,
       TRY_CAST(regexp_replace(list_price, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS list_price,
       TRY_CAST(regexp_replace(weight_kg, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS weight_kg,
       TRY_CAST(regexp_replace(case_pack, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)) AS case_pack
FROM item_feed
