SELECT 'txn_date' AS column_name, count(txn_date) AS count, avg(CASE WHEN regexp_full_match(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS stddev, min(txn_date) AS min, max(txn_date) AS max FROM ledger_rows
UNION ALL
SELECT 'domain' AS column_name, count(domain) AS count, avg(CASE WHEN regexp_full_match(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS stddev, min(domain) AS min, max(domain) AS max FROM ledger_rows
UNION ALL
SELECT 'location' AS column_name, count(location) AS count, avg(CASE WHEN regexp_full_match(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS stddev, min(location) AS min, max(location) AS max FROM ledger_rows
UNION ALL
SELECT 'value' AS column_name, count(value) AS count, avg(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS stddev, min(value) AS min, max(value) AS max FROM ledger_rows
UNION ALL
SELECT 'txn_count' AS column_name, count(txn_count) AS count, avg(CASE WHEN regexp_full_match(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS stddev, min(txn_count) AS min, max(txn_count) AS max FROM ledger_rows
