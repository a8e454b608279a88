SELECT location, avg(txn_count) AS avg_transaction_count
FROM typed_ledger
GROUP BY location
ORDER BY location ASC NULLS FIRST
