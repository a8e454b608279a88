SELECT txn_date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - txn_date > 7) AS late_lines,
       CAST(max(CAST(landed_at AS DATE) - txn_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - txn_date > 7) / CAST(count(*) AS DOUBLE) AS late_share
FROM typed_ledger
WHERE txn_date IS NOT NULL
GROUP BY txn_date
