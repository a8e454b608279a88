WITH r AS (
  SELECT location, avg(txn_count) AS avg_transaction_count
  FROM typed_ledger GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY avg_transaction_count ASC NULLS FIRST, location ASC NULLS FIRST) AS INTEGER) AS position,
       location, avg_transaction_count
FROM r
