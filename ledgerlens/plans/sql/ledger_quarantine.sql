WITH j AS (
  SELECT src_file, line_no, raw_txn_date AS txn_date, domain, location, raw_value AS value, raw_txn_count AS txn_count,
    CASE WHEN txn_date IS NULL THEN 'bad_date'
         WHEN value IS NULL THEN 'bad_value'
         WHEN txn_count IS NULL THEN 'bad_count'
         WHEN location IS NULL OR trim(location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'no_location'
         WHEN NOT coalesce(upper(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN (SELECT domain FROM domain_codes), FALSE) THEN 'unknown_domain'
    END AS reason
  FROM typed_ledger
)
SELECT DISTINCT src_file, line_no, reason, txn_date, domain, location, value, txn_count
FROM j WHERE reason IS NOT NULL
