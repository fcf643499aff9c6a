WITH known AS (
  SELECT inventory_id FROM stock_header UNION SELECT inventory_id FROM header_feed),
flagged AS (
  SELECT f.transaction_id, f.inventory_id, f.transaction_date,
         (f.inventory_id IS NULL OR f.inventory_id NOT IN
            (SELECT inventory_id FROM known WHERE inventory_id IS NOT NULL)) AS missing_header,
         COALESCE(NOT (CAST(timezone('UTC', f.transaction_date) AS DATE)
                       BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'), true) AS missing_calendar
  FROM txn_feed f)
SELECT * FROM flagged WHERE missing_header OR missing_calendar
