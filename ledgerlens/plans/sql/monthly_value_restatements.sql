WITH landed AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, domain,
         CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
         count(*) AS lines, CAST(sum(value) AS BIGINT) AS added_value
  FROM clean_ledger_publish GROUP BY ALL
)
SELECT a.month, a.domain, a.landed_month, a.lines, a.added_value, CAST(sum(b.added_value) AS BIGINT) AS known_value
FROM landed a JOIN landed b ON a.month = b.month AND a.domain = b.domain AND b.landed_month <= a.landed_month
GROUP BY ALL
