SELECT count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM ledger_rows
