WITH d AS (
  SELECT domain, txn_date, CAST(sum(value) AS BIGINT) AS day_value
  FROM typed_ledger
  WHERE domain IS NOT NULL AND txn_date IS NOT NULL AND value IS NOT NULL
  GROUP BY domain, txn_date
)
SELECT a.domain, a.txn_date, a.day_value, CAST(sum(b.day_value) AS BIGINT) AS value_7day
FROM d a JOIN d b ON a.domain = b.domain AND b.txn_date BETWEEN a.txn_date - 6 AND a.txn_date
GROUP BY a.domain, a.txn_date, a.day_value
