WITH days AS (
  SELECT location, txn_date, sum(txn_count) AS day_total
  FROM typed_ledger
  WHERE txn_date IS NOT NULL AND txn_count IS NOT NULL
  GROUP BY location, txn_date
)
SELECT location, count(*) AS days, CAST(sum(day_total) AS BIGINT) AS total_transactions,
       sum(day_total) / CAST(count(*) AS DOUBLE) AS avg_daily_transactions
FROM days GROUP BY location
