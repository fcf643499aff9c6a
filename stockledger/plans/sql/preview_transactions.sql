SELECT * FROM stock_txn
ORDER BY transaction_id NULLS FIRST, inventory_id NULLS FIRST, upc NULLS FIRST, sku NULLS FIRST,
         product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
         total_value NULLS FIRST, transaction_date NULLS FIRST, transaction_type NULLS FIRST,
         created_date NULLS FIRST, updated_date NULLS FIRST, created_by NULLS FIRST,
         updated_by NULLS FIRST
LIMIT 20
