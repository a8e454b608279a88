WITH p AS (
  SELECT domain,
         CAST(sum(txn_count) AS BIGINT) AS total_transactions,
         CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY domain
), m AS (SELECT max(total_value) AS mx FROM p)
SELECT domain, total_transactions, total_value,
       CASE WHEN mx <> 0 THEN CAST(total_value AS DOUBLE) / CAST(mx AS DOUBLE) * 1000.0 END AS bubble_size
FROM p, m
