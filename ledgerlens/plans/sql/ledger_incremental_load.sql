SELECT src_file, line_no, landed_at, txn_date, year, month, domain, location, value, txn_count FROM typed_ledger
