SELECT CAST(txn_date AS TIMESTAMP) AS day, domain,
       avg(txn_count) AS avg_transaction_count, count(*) AS lines
FROM typed_ledger
WHERE txn_date IS NOT NULL AND domain IS NOT NULL AND txn_count IS NOT NULL
GROUP BY txn_date, domain
