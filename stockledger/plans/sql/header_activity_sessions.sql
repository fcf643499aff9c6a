WITH rows AS (
  SELECT inventory_id, transaction_date, quantity,
         CASE WHEN lag(transaction_date) OVER w IS NULL
                   OR epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w)
                      > CAST(30 AS BIGINT) * 60 * 1000000
              THEN 1 ELSE 0 END AS new_session
  FROM txn_feed
  WHERE inventory_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY inventory_id ORDER BY transaction_date)),
numbered AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY inventory_id ORDER BY transaction_date
                                   ROWS UNBOUNDED PRECEDING) AS sid
  FROM rows)
SELECT inventory_id, MIN(transaction_date) AS session_start, MAX(transaction_date) AS session_end,
       COUNT(*) AS rows, SUM(quantity) AS quantity_sum
FROM numbered GROUP BY inventory_id, sid
