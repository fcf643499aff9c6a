WITH tuples AS (
  SELECT DISTINCT inventory_id, location_id, fiscal_period, fiscal_year, fiscal_month,
         fiscal_quarter
  FROM header_feed WHERE inventory_id IS NOT NULL),
versions AS (SELECT inventory_id, COUNT(*) AS versions FROM tuples GROUP BY inventory_id),
rows_per_id AS (
  SELECT inventory_id, COUNT(*) AS header_rows FROM header_feed
  WHERE inventory_id IS NOT NULL GROUP BY inventory_id)
SELECT v.inventory_id, v.versions, r.header_rows
FROM versions v JOIN rows_per_id r USING (inventory_id)
WHERE v.versions >= 2
