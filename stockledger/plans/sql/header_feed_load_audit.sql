WITH loaded AS (SELECT DISTINCT inventory_id FROM stock_header),
labelled AS (
  SELECT f.*,
         (f.inventory_id IS NOT NULL AND f.location_id IS NOT NULL AND f.fiscal_period IS NOT NULL
          AND f.fiscal_year IS NOT NULL AND f.fiscal_month IS NOT NULL
          AND f.fiscal_quarter IS NOT NULL) AS is_valid,
         l.inventory_id IS NOT NULL AS known
  FROM header_feed f LEFT JOIN loaded l ON f.inventory_id = l.inventory_id),
base AS (
  SELECT batch_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
         COUNT(*) FILTER (WHERE known) AS known_rows
  FROM labelled GROUP BY batch_id),
rep AS (
  SELECT batch_id, SUM(c - 1) AS repeated_rows FROM (
    SELECT batch_id, COUNT(*) AS c FROM header_feed
    GROUP BY inventory_id, location_id, fiscal_period, fiscal_year, fiscal_month,
             fiscal_quarter, source_system, raw_data, batch_id, received_at)
  GROUP BY batch_id),
firsts AS (
  SELECT batch_id, COUNT(*) AS new_ids FROM (
    SELECT inventory_id, MIN(batch_id) AS batch_id FROM header_feed
    WHERE inventory_id IS NOT NULL GROUP BY inventory_id)
  WHERE inventory_id NOT IN (SELECT inventory_id FROM loaded WHERE inventory_id IS NOT NULL)
  GROUP BY batch_id)
SELECT b.batch_id, b.rows, b.invalid_rows,
       CAST(COALESCE(r.repeated_rows, 0) AS BIGINT) AS repeated_rows, b.known_rows,
       CAST(COALESCE(n.new_ids, 0) AS BIGINT) AS new_ids
FROM base b LEFT JOIN rep r USING (batch_id) LEFT JOIN firsts n USING (batch_id)
