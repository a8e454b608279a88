SELECT txn_date, domain, avg(value) AS avg_transaction_value
FROM typed_ledger
GROUP BY txn_date, domain
ORDER BY txn_date ASC NULLS FIRST, domain ASC NULLS FIRST
