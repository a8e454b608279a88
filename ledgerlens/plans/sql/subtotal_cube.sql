WITH lines AS (
  SELECT *, date_trunc('year', txn_date)::DATE AS year, date_trunc('month', txn_date)::DATE AS month FROM clean_ledger_publish
), places AS (
  SELECT 'all' AS place_level, NULL AS of_state, NULL::BIGINT AS of_city_id, NULL AS of_city, * FROM lines
  UNION ALL SELECT 'state', state, NULL, NULL, * FROM lines
  UNION ALL SELECT 'city', state, city_id, city, * FROM lines
), domains AS (
  SELECT NULL AS of_domain, false AS by_domain, * FROM places UNION ALL SELECT domain, true, * FROM places
), periods AS (
  SELECT 'all' AS period_level, NULL::DATE AS period, * FROM domains
  UNION ALL SELECT 'year', year, * FROM domains
  UNION ALL SELECT 'month', month, * FROM domains
)
SELECT place_level, of_state AS state, of_city_id AS city_id, of_city AS city, of_domain AS domain, period_level, period,
       count(*) AS lines, sum(value)::BIGINT AS total_value, sum(txn_count)::BIGINT AS total_transactions, count(DISTINCT txn_date) AS active_days
FROM periods
GROUP BY place_level, of_state, of_city_id, of_city, by_domain, of_domain, period_level, period
