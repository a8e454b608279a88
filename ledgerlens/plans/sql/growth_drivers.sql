WITH monthly AS (
  SELECT city_id, city, domain, date_trunc('month', txn_date)::DATE AS month, sum(value) AS value, sum(txn_count) AS transactions
  FROM clean_ledger_publish WHERE city_id IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT city_id, city, domain, month FROM monthly
  UNION
  SELECT city_id, city, domain, (month + INTERVAL 1 YEAR)::DATE FROM monthly
), paired AS (
  SELECT k.city_id, k.city, k.domain, k.month,
         coalesce(n.value, 0)::BIGINT AS value, coalesce(b.value, 0)::BIGINT AS value_before,
         coalesce(n.transactions, 0)::BIGINT AS transactions, coalesce(b.transactions, 0)::BIGINT AS transactions_before
  FROM keys k
  LEFT JOIN monthly n ON n.city_id = k.city_id AND n.domain = k.domain AND n.month = k.month
  LEFT JOIN monthly b ON b.city_id = k.city_id AND b.domain = k.domain AND b.month = k.month - INTERVAL 1 YEAR
  WHERE k.month IN (SELECT month FROM monthly) AND k.month - INTERVAL 1 YEAR IN (SELECT month FROM monthly)
), split AS (
  SELECT *, value - value_before AS value_change,
         CASE WHEN transactions = 0 OR transactions_before = 0 THEN (value - value_before)::DOUBLE
              ELSE (transactions - transactions_before)::DOUBLE * value_before / transactions_before END AS volume_effect
  FROM paired
)
SELECT city_id, city, domain, month, value, value_before, transactions, transactions_before, value_change, volume_effect,
       value_change - volume_effect AS amount_effect
FROM split
