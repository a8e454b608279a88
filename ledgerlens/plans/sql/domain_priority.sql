SELECT domain,
       CAST(sum(txn_count) AS BIGINT) AS total_transactions,
       CAST(sum(value) AS BIGINT) AS total_value
FROM typed_ledger
GROUP BY domain
ORDER BY total_transactions DESC NULLS LAST, domain ASC NULLS FIRST
