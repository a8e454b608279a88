WITH f AS (
  SELECT src_file, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines FROM ledger_rows GROUP BY src_file
), u AS (
  SELECT u.src_file, u.landed_at, u.declared_rows,
         coalesce(f.lines, 0) AS lines, coalesce(f.distinct_lines, 0) AS distinct_lines,
         coalesce(list_sort(list_transform(string_split(u.header, ','), lambda x: lower(trim(x))))
                  = ['date', 'domain', 'location', 'transaction_count', 'value'], FALSE) AS header_ok
  FROM ledger_uploads u LEFT JOIN f ON u.src_file = f.src_file
)
SELECT src_file, landed_at, declared_rows, lines, distinct_lines, header_ok,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN declared_rows IS NULL THEN 'no_manifest'
            WHEN distinct_lines < declared_rows THEN 'short'
            WHEN distinct_lines > declared_rows THEN 'long'
            ELSE 'ok' END AS status
FROM u
