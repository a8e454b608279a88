WITH p AS (
  SELECT domain,
         CAST(sum(txn_count) AS BIGINT) AS total_transactions,
         CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY domain
), n AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_transactions DESC NULLS LAST, domain ASC NULLS FIRST) AS INTEGER) AS position
  FROM p
)
SELECT domain, position, 'total_transactions' AS measure, total_transactions AS amount FROM n
UNION ALL
SELECT domain, position, 'total_value' AS measure, total_value AS amount FROM n
