SELECT location, avg(value) AS avg_transaction_value
FROM typed_ledger
GROUP BY location
ORDER BY location ASC NULLS FIRST
