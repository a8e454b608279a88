SELECT 'value' AS column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max FROM typed_ledger
UNION ALL
SELECT 'txn_count', count(txn_count), avg(txn_count), stddev_samp(txn_count), min(txn_count), max(txn_count) FROM typed_ledger
