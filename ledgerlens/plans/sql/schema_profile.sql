SELECT CAST(1 AS INTEGER) AS position, 'src_file' AS column_name, 'string' AS data_type, TRUE AS nullable, count(src_file) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'line_no' AS column_name, 'bigint' AS data_type, TRUE AS nullable, count(line_no) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'landed_at' AS column_name, 'timestamp_ntz' AS data_type, TRUE AS nullable, count(landed_at) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'txn_date' AS column_name, 'string' AS data_type, TRUE AS nullable, count(txn_date) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'domain' AS column_name, 'string' AS data_type, TRUE AS nullable, count(domain) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'location' AS column_name, 'string' AS data_type, TRUE AS nullable, count(location) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'value' AS column_name, 'string' AS data_type, TRUE AS nullable, count(value) AS non_null FROM ledger_rows
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'txn_count' AS column_name, 'string' AS data_type, TRUE AS nullable, count(txn_count) AS non_null FROM ledger_rows
