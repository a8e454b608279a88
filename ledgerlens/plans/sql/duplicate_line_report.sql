SELECT src_file, line_no, count(*) AS occurrences
FROM ledger_rows GROUP BY src_file, line_no HAVING count(*) > 1
