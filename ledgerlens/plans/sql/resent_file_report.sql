WITH c AS (
  SELECT DISTINCT src_file, CAST(line_no AS VARCHAR) || '|' || CASE WHEN txn_date IS NULL THEN 'N' ELSE 'S' || length(txn_date) || ':' || txn_date END || '|' || CASE WHEN domain IS NULL THEN 'N' ELSE 'S' || length(domain) || ':' || domain END || '|' || CASE WHEN location IS NULL THEN 'N' ELSE 'S' || length(location) || ':' || location END || '|' || CASE WHEN value IS NULL THEN 'N' ELSE 'S' || length(value) || ':' || value END || '|' || CASE WHEN txn_count IS NULL THEN 'N' ELSE 'S' || length(txn_count) || ':' || txn_count END AS enc, line_no FROM ledger_rows
), f AS (
  SELECT c.src_file, string_agg(c.enc, chr(1) ORDER BY c.enc) AS content, count(DISTINCT c.line_no) AS lines
  FROM c GROUP BY c.src_file
), fl AS (
  SELECT f.*, (SELECT min(landed_at) FROM ledger_rows r WHERE r.src_file = f.src_file) AS landed_at FROM f
), g AS (
  SELECT content, arg_min(src_file, (landed_at, src_file)) AS first_file,
         min(landed_at) AS first_landed_at, count(*) AS copies
  FROM fl GROUP BY content
)
SELECT fl.src_file, fl.landed_at, g.first_file, g.first_landed_at, fl.lines
FROM fl JOIN g ON fl.content = g.content
WHERE g.copies > 1 AND fl.src_file <> g.first_file
