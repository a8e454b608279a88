WITH counted AS (
  SELECT s.branch_id, s.seq_no,
         min((u.landed_at, s.src_file)) AS earliest
  FROM upload_slips s JOIN ledger_uploads u ON u.src_file = s.src_file GROUP BY s.branch_id, s.seq_no
), delays AS (
  SELECT c.branch_id, c.seq_no, date_diff('day', s.business_date, CAST(u.landed_at AS DATE)) AS delay
  FROM counted c JOIN upload_slips s ON s.src_file = c.earliest[2] JOIN ledger_uploads u ON u.src_file = s.src_file
), per AS (
  SELECT branch_id, count(*) AS files, avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days,
         min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no, list(seq_no) AS seen
  FROM delays GROUP BY branch_id
)
SELECT branch_id, files, avg_delay_days, max_delay_days, first_seq_no, last_seq_no,
       last_seq_no - first_seq_no + 1 - files AS missing_files,
       list_filter(range(first_seq_no, last_seq_no + 1), lambda n: NOT list_contains(seen, n)) AS missing_seq_nos
FROM per
