WITH c AS (
  SELECT src_file, line_no, location, CASE WHEN regexp_full_match(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS x FROM ledger_rows
), k AS (
  SELECT * FROM c WHERE location IS NOT NULL AND x IS NOT NULL
), q AS (
  SELECT location, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM k GROUP BY location
), f AS (
  SELECT location, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT k.src_file, k.line_no, k.location, k.x AS txn_count, f.lower_fence, f.upper_fence
FROM k JOIN f ON k.location = f.location
WHERE k.x < f.lower_fence OR k.x > f.upper_fence
