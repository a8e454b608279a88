SELECT DISTINCT t.src_file, t.line_no, t.landed_at, t.txn_date, upper(trim(t.domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS domain,
       t.location, m.city_id, m.city, d.state, t.value, t.txn_count
FROM typed_ledger t
LEFT JOIN location_label_map m ON m.location = t.location
LEFT JOIN city_directory d ON d.city_id = m.city_id
WHERE t.txn_date IS NOT NULL AND t.value IS NOT NULL AND t.txn_count IS NOT NULL
  AND trim(t.location, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> ''
  AND upper(trim(t.domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN (SELECT domain FROM domain_codes)
  AND t.src_file NOT IN (SELECT src_file FROM resent_file_report)
