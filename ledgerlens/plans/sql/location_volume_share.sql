WITH per AS (
  SELECT location, CAST(sum(txn_count) AS BIGINT) AS total_transactions
  FROM typed_ledger GROUP BY location
), grand AS (
  SELECT sum(txn_count) AS total FROM typed_ledger
)
SELECT location, total_transactions,
       CASE WHEN grand.total <> 0 THEN total_transactions / CAST(grand.total AS DOUBLE) END AS share
FROM per, grand
