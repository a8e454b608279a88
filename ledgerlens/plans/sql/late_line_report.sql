SELECT src_file, max(landed_at) AS landed_at, count(*) AS dated_lines,
       CAST(max(CAST(landed_at AS DATE) - txn_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - txn_date > 7) AS lines_over_7_days
FROM typed_ledger WHERE txn_date IS NOT NULL
GROUP BY src_file
