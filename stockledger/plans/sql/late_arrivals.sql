SELECT batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(transaction_date)
                              > CAST(72 AS BIGINT) * 3600 * 1000000) AS late_rows,
       COUNT(*) FILTER (WHERE received_at < transaction_date) AS early_rows,
       COUNT(*) FILTER (WHERE transaction_date IS NULL) AS undated_rows,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(transaction_date)) / 1000000.0) AS BIGINT)
         AS max_lag_seconds
FROM txn_feed
GROUP BY batch_id
