WITH p AS (
  SELECT domain,
         CAST(sum(txn_count) AS BIGINT) AS total_transactions,
         CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY domain
), m AS (SELECT max(total_value) AS mx FROM p),
s AS (
  SELECT domain, total_transactions,
         CASE WHEN mx <> 0 THEN CAST(total_value AS DOUBLE) / CAST(mx AS DOUBLE) * 1000.0 END AS bubble_size
  FROM p, m
), r AS (SELECT min(bubble_size) AS lo, max(bubble_size) AS hi FROM s)
SELECT domain, total_transactions, bubble_size,
       CASE WHEN bubble_size IS NULL THEN NULL
            WHEN hi = lo THEN 100.0
            ELSE 100.0 + 900.0 * (bubble_size - lo) / (hi - lo) END AS marker_size
FROM s, r
