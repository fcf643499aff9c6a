WITH ordered AS (
  SELECT inventory_id, location_id, fiscal_period, fiscal_year, fiscal_month, fiscal_quarter,
         received_at,
         row_number() OVER w AS n,
         lag(location_id) OVER w AS p1, lag(fiscal_period) OVER w AS p2,
         lag(fiscal_year) OVER w AS p3, lag(fiscal_month) OVER w AS p4,
         lag(fiscal_quarter) OVER w AS p5
  FROM header_feed WHERE inventory_id IS NOT NULL
  WINDOW w AS (PARTITION BY inventory_id
               ORDER BY received_at NULLS FIRST, batch_id NULLS FIRST, location_id NULLS FIRST,
                        fiscal_period NULLS FIRST, fiscal_year NULLS FIRST,
                        fiscal_month NULLS FIRST, fiscal_quarter NULLS FIRST)),
starts AS (
  SELECT * FROM ordered
  WHERE n = 1 OR location_id IS DISTINCT FROM p1 OR fiscal_period IS DISTINCT FROM p2
     OR fiscal_year IS DISTINCT FROM p3 OR fiscal_month IS DISTINCT FROM p4
     OR fiscal_quarter IS DISTINCT FROM p5)
SELECT inventory_id,
       CAST(row_number() OVER (PARTITION BY inventory_id ORDER BY n) AS INT) AS version_no,
       location_id, fiscal_period, fiscal_year, fiscal_month, fiscal_quarter,
       received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY inventory_id ORDER BY n) AS valid_to,
       lead(n) OVER (PARTITION BY inventory_id ORDER BY n) IS NULL AS is_current
FROM starts
