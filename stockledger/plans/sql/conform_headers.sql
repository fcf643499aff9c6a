SELECT inventory_id, location_id, fiscal_period, fiscal_year, fiscal_month, fiscal_quarter,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_date,
       'etl_process' AS created_by, 'etl_process' AS updated_by
FROM header_feed
