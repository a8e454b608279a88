SELECT domain, total_value, total_transactions,
       CASE WHEN total_transactions <> 0 THEN total_value / CAST(total_transactions AS DOUBLE) END AS avg_ticket
FROM (
  SELECT domain,
         CAST(sum(CASE WHEN value IS NOT NULL AND txn_count IS NOT NULL THEN value END) AS BIGINT) AS total_value,
         CAST(sum(CASE WHEN value IS NOT NULL AND txn_count IS NOT NULL THEN txn_count END) AS BIGINT) AS total_transactions
  FROM typed_ledger
  GROUP BY domain
)
