WITH d AS (
  SELECT txn_date, CAST(sum(txn_count) AS BIGINT) AS total_transactions
  FROM typed_ledger
  WHERE txn_date IS NOT NULL AND txn_count IS NOT NULL
  GROUP BY txn_date
)
SELECT CAST(row_number() OVER (ORDER BY total_transactions DESC, txn_date ASC) AS INTEGER) AS position,
       txn_date, total_transactions
FROM d
ORDER BY position
LIMIT 10
