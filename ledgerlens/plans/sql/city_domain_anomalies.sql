WITH daily AS (
  SELECT city_id, city, domain, txn_date, sum(txn_count) AS transactions
  FROM clean_ledger_publish WHERE city_id IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT city_id, city, domain, min(txn_date) AS first_date FROM daily GROUP BY ALL
), filled AS (
  SELECT p.city_id, p.city, p.domain, d.txn_date, CAST(coalesce(x.transactions, 0) AS BIGINT) AS transactions
  FROM pairs p
  JOIN (SELECT DISTINCT txn_date FROM daily) d ON d.txn_date >= p.first_date
  LEFT JOIN daily x ON x.city_id = p.city_id AND x.domain = p.domain AND x.txn_date = d.txn_date
), boxes AS (
  SELECT city_id, domain, dayofweek(txn_date) AS weekday,
         quantile_cont(CAST(transactions AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(transactions AS DOUBLE), 0.75) AS q3
  FROM filled GROUP BY ALL
)
SELECT f.city_id, f.city, f.domain, f.txn_date, f.transactions,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM filled f JOIN boxes b ON b.city_id = f.city_id AND b.domain = f.domain AND b.weekday = dayofweek(f.txn_date)
WHERE f.transactions < q1 - 1.5 * (q3 - q1) OR f.transactions > q3 + 1.5 * (q3 - q1)
