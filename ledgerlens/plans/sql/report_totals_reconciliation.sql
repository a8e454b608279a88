WITH lt AS (
  SELECT location, sum(txn_count) AS tt, sum(value) AS tv FROM typed_ledger GROUP BY location
), ldt AS (
  SELECT location, domain, sum(value) AS tv FROM typed_ledger GROUP BY location, domain
), dt AS (
  SELECT domain, sum(value) AS tv FROM typed_ledger GROUP BY domain
), dp AS (
  SELECT domain, sum(txn_count) AS tt, sum(value) AS tv FROM typed_ledger GROUP BY domain
)
SELECT 'location_totals' AS report, CAST(sum(tv) AS BIGINT) AS total_value, CAST(sum(tt) AS BIGINT) AS total_transactions FROM lt
UNION ALL
SELECT 'location_domain_totals', CAST(sum(tv) AS BIGINT), CAST(NULL AS BIGINT) FROM ldt
UNION ALL
SELECT 'domain_totals', CAST(sum(tv) AS BIGINT), CAST(NULL AS BIGINT) FROM dt
UNION ALL
SELECT 'domain_priority', CAST(sum(tv) AS BIGINT), CAST(sum(tt) AS BIGINT) FROM dp
