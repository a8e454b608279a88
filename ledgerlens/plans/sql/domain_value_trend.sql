WITH d AS (
  SELECT domain, txn_date, CAST(sum(value) AS DOUBLE) AS y
  FROM typed_ledger
  WHERE domain IS NOT NULL AND txn_date IS NOT NULL AND value IS NOT NULL
  GROUP BY domain, txn_date
)
SELECT domain, count(*) AS days, avg(y) AS mean_daily_value,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, CAST(txn_date - DATE '1970-01-01' AS DOUBLE)) END AS slope_per_day
FROM d GROUP BY domain
