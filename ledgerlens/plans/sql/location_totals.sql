SELECT location,
       CAST(sum(txn_count) AS BIGINT) AS total_transactions,
       CAST(sum(value) AS BIGINT) AS total_value,
       count(txn_count) AS number_of_transactions
FROM typed_ledger
GROUP BY location
ORDER BY total_value DESC NULLS LAST, location ASC NULLS FIRST
