WITH m AS (
  SELECT domain, year, month, CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger
  WHERE domain IS NOT NULL AND txn_date IS NOT NULL AND value IS NOT NULL
  GROUP BY domain, year, month
)
SELECT a.domain, a.year, a.month, a.total_value, b.total_value AS prev_total_value,
       CASE WHEN b.total_value <> 0 THEN CAST(a.total_value - b.total_value AS DOUBLE) / CAST(b.total_value AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b
  ON a.domain = b.domain AND b.year * 12 + b.month = a.year * 12 + a.month - 1
