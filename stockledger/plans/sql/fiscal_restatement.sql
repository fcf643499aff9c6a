-- Builds the whole state of both feeds once for each month's publication and once for now.
WITH headers AS (
  SELECT inventory_id, fiscal_year, fiscal_month, received_at, batch_id, location_id, fiscal_period
  FROM header_feed WHERE inventory_id IS NOT NULL
  UNION ALL
  SELECT inventory_id, fiscal_year, fiscal_month, NULL, NULL, location_id, fiscal_period
  FROM stock_header
  QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY created_date, location_id, fiscal_period, fiscal_year, fiscal_month) = 1),
valid AS (
  SELECT *, quantity::DECIMAL(10,0) * unit_price AS value FROM txn_feed
  WHERE transaction_id IS NOT NULL AND inventory_id IS NOT NULL AND upc IS NOT NULL
    AND sku IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND transaction_date IS NOT NULL AND transaction_type IS NOT NULL
    AND abs(quantity::DECIMAL(18,0) * unit_price) <= 9999999999.99),
months AS (
  SELECT DISTINCT fiscal_year AS y, fiscal_month AS m,
         (make_timestamp(fiscal_year, fiscal_month, 1, 0, 0, 0) + INTERVAL 1 MONTH
          + INTERVAL 72 HOURS)::TIMESTAMPTZ AS at_time
  FROM headers WHERE fiscal_year BETWEEN 1 AND 9998 AND fiscal_month BETWEEN 1 AND 12),
-- The month's own publication, and a moment after everything was received.
moments AS (
  SELECT y, m, at_time, false AS is_now FROM months
  UNION ALL SELECT NULL, NULL, TIMESTAMPTZ '9999-12-31 00:00:00+00', true),
header_then AS (
  SELECT at_time, is_now, y, m, inventory_id, fiscal_year, fiscal_month
  FROM moments JOIN headers ON received_at IS NULL OR received_at <= at_time
  QUALIFY row_number() OVER (
    PARTITION BY is_now, y, m, inventory_id
    ORDER BY received_at DESC NULLS LAST, batch_id DESC NULLS LAST, location_id DESC NULLS LAST,
             fiscal_period DESC NULLS LAST, fiscal_year DESC NULLS LAST,
             fiscal_month DESC NULLS LAST) = 1),
txn_then AS (
  SELECT is_now, y, m, transaction_id, inventory_id, value
  FROM moments JOIN valid ON received_at <= at_time
  QUALIFY row_number() OVER (
    PARTITION BY is_now, y, m, transaction_id
    ORDER BY received_at DESC, batch_id DESC, inventory_id DESC, upc DESC, sku DESC,
             product_name DESC NULLS LAST, quantity DESC, unit_price DESC) = 1),
counted AS (
  SELECT t.is_now, transaction_id, fiscal_year, fiscal_month, value
  FROM txn_then t JOIN header_then h
    ON h.is_now = t.is_now AND h.y IS NOT DISTINCT FROM t.y AND h.m IS NOT DISTINCT FROM t.m
   AND h.inventory_id = t.inventory_id
  WHERE fiscal_year BETWEEN 1 AND 9998 AND fiscal_month BETWEEN 1 AND 12
    AND (t.is_now OR (fiscal_year = t.y AND fiscal_month = t.m))),
pairs AS (
  SELECT fiscal_year, fiscal_month, transaction_id, max(value) FILTER (NOT is_now) AS was,
         max(value) FILTER (is_now) AS now_value
  FROM counted GROUP BY ALL)
SELECT fiscal_year, fiscal_month,
       coalesce(sum(was), 0)::DECIMAL(22,2) AS published_value,
       count(*) FILTER (was IS NULL) AS added_count,
       coalesce(sum(now_value) FILTER (was IS NULL), 0)::DECIMAL(22,2) AS added_value,
       count(*) FILTER (now_value IS NULL) AS removed_count,
       coalesce(sum(was) FILTER (now_value IS NULL), 0)::DECIMAL(22,2) AS removed_value,
       count(*) FILTER (was <> now_value) AS corrected_count,
       coalesce(sum(now_value - was), 0)::DECIMAL(22,2) AS corrected_value,
       coalesce(sum(now_value), 0)::DECIMAL(22,2) AS current_value
FROM pairs GROUP BY ALL
