SELECT domain,
       CAST(sum(value) AS BIGINT) AS total_value,
       count(txn_count) AS number_of_transactions
FROM typed_ledger
GROUP BY domain
ORDER BY total_value DESC NULLS LAST, domain ASC NULLS FIRST
