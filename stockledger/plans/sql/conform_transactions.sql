SELECT transaction_id, inventory_id, upc, sku, product_name, quantity, unit_price,
       CASE WHEN abs(CAST(quantity AS DECIMAL(18,0)) * unit_price) <= 9999999999.99
            THEN CAST(CAST(quantity AS DECIMAL(18,0)) * unit_price AS DECIMAL(12,2)) END
         AS total_value,
       transaction_date, transaction_type,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_date,
       'etl_process' AS created_by, 'etl_process' AS updated_by
FROM txn_feed
