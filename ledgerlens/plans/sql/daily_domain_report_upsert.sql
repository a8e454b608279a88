SELECT txn_date, domain,
       CAST(sum(value) AS BIGINT) AS total_value,
       count(value) AS value_lines,
       sum(value) / CAST(nullif(count(value), 0) AS DOUBLE) AS avg_transaction_value
FROM typed_ledger
GROUP BY txn_date, domain
