SELECT txn_date,
       CAST(sum(value) AS BIGINT) AS total_value,
       CAST(sum(txn_count) AS BIGINT) AS total_transactions,
       count(*) AS lines
FROM typed_ledger
GROUP BY txn_date
