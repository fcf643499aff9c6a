WITH t1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY created_date, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
               product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               total_value NULLS FIRST, transaction_date NULLS FIRST,
               transaction_type NULLS FIRST, updated_date NULLS FIRST,
               created_by NULLS FIRST, updated_by NULLS FIRST) AS rn
    FROM stock_txn WHERE transaction_id IS NOT NULL) WHERE rn = 1),
sold AS (
  SELECT upper(trim(sku, E' \t\n\v\f\r')) AS sku, transaction_id, transaction_date, quantity,
         total_value
  FROM t1 WHERE upper(trim(transaction_type, E' \t\n\v\f\r')) = 'OUTBOUND'),
versions AS (
  SELECT s.transaction_id, round(TRY_CAST(
           regexp_replace(i.unit_cost, '[^0-9.-]', '', 'g') AS DECIMAL(38,10)), 2) AS cost,
         row_number() OVER (
           PARTITION BY s.transaction_id
           ORDER BY i.updated_at DESC, i.sku DESC NULLS LAST, i.upc DESC NULLS LAST,
                    i.product_name DESC NULLS LAST, i.category DESC NULLS LAST,
                    i.unit_cost DESC NULLS LAST, i.list_price DESC NULLS LAST,
                    i.weight_kg DESC NULLS LAST, i.case_pack DESC NULLS LAST,
                    i.currency DESC NULLS LAST, i.source_system DESC NULLS LAST) AS rn
  FROM sold s JOIN item_feed i
    ON upper(trim(i.sku, E' \t\n\v\f\r')) = s.sku AND i.updated_at <= s.transaction_date),
costed AS (
  SELECT s.*, CASE WHEN abs(cost) <= 99999999.99 THEN cost::DECIMAL(10,2) END AS cost
  FROM sold s LEFT JOIN versions v ON s.transaction_id = v.transaction_id AND v.rn = 1)
SELECT sku, strftime(transaction_date, '%Y-%m') AS txn_month, count(*) AS transaction_count,
       sum(total_value)::DECIMAL(22,2) AS total_value,
       count(*) FILTER (WHERE cost IS NULL) AS uncosted_count,
       sum(total_value) FILTER (WHERE cost IS NOT NULL)::DECIMAL(22,2) AS costed_value,
       sum(quantity * cost)::DECIMAL(38,2) AS total_cost,
       (sum(total_value) FILTER (WHERE cost IS NOT NULL) - sum(quantity * cost))::DECIMAL(38,2)
         AS margin
FROM costed GROUP BY 1, 2
