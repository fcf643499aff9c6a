WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, batch_id DESC, inventory_id DESC NULLS LAST, upc DESC NULLS LAST,
             sku DESC NULLS LAST, product_name DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, transaction_date DESC NULLS LAST,
             transaction_type DESC NULLS LAST, source_system DESC NULLS LAST,
             raw_data DESC NULLS LAST, uom DESC NULLS LAST, lot_code DESC NULLS LAST,
             expiry_date DESC NULLS LAST) AS rn
  FROM txn_feed_v2),
sent AS (
  SELECT inventory_id, location_id FROM header_feed WHERE inventory_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY received_at DESC, batch_id DESC, location_id DESC NULLS LAST) = 1),
known AS (
  SELECT inventory_id, location_id FROM stock_header
  QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY created_date, location_id) = 1),
day AS (SELECT max(received_at)::DATE AS as_of FROM txn_feed_v2),
located AS (
  SELECT CASE WHEN s.inventory_id IS NOT NULL THEN s.location_id ELSE k.location_id END
           AS location_id,
         r.*, upper(trim(transaction_type, E' \t\n\v\f\r')) AS kind
  FROM ranked r LEFT JOIN sent s ON s.inventory_id = r.inventory_id
  LEFT JOIN known k ON k.inventory_id = r.inventory_id
  WHERE rn = 1 OR transaction_id IS NULL)
SELECT location_id, sku, lot_code, expiry_date, uom, expiry_date < as_of AS is_expired,
       coalesce(sum(quantity) FILTER (kind = 'INBOUND'), 0)::BIGINT AS inbound_quantity,
       coalesce(sum(quantity) FILTER (kind = 'OUTBOUND'), 0)::BIGINT AS outbound_quantity,
       coalesce(sum(quantity) FILTER (kind IS NULL OR kind NOT IN ('INBOUND', 'OUTBOUND')), 0)
         ::BIGINT AS other_quantity
FROM located, day WHERE expiry_date <= as_of + 90
GROUP BY location_id, sku, lot_code, expiry_date, uom, as_of
