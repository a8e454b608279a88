WITH bad AS (
  SELECT DISTINCT q.src_file, q.line_no, q.reason, r.landed_at,
         CASE q.reason WHEN 'bad_date' THEN q.txn_date WHEN 'bad_value' THEN q.value WHEN 'bad_count' THEN q.txn_count
                       WHEN 'no_location' THEN q.location ELSE q.domain END AS text
  FROM ledger_quarantine q JOIN ledger_rows r ON r.src_file = q.src_file AND r.line_no = q.line_no
), layouts AS (
  SELECT reason, regexp_replace(text, '[0-9]+', '9', 'g') AS layout, count(*) AS lines, count(DISTINCT src_file) AS files,
         min(text) AS example, max(landed_at) AS last_landed_at
  FROM bad GROUP BY ALL
)
SELECT reason, layout, lines, lines / sum(lines) OVER (PARTITION BY reason) AS share, files, example, last_landed_at FROM layouts
