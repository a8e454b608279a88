WITH c AS (
  SELECT location, CASE WHEN regexp_full_match(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS x FROM ledger_rows
), k AS (
  SELECT * FROM c WHERE location IS NOT NULL AND x IS NOT NULL
), q AS (
  SELECT location, count(*) AS n,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM k GROUP BY location
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.location, f.n, f.q1, f.median, f.q3,
       least(min(CASE WHEN k.x >= f.lo THEN k.x END), f.q1) AS lower_whisker,
       greatest(max(CASE WHEN k.x <= f.hi THEN k.x END), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE k.x < f.lo OR k.x > f.hi) AS outliers
FROM f JOIN k ON k.location = f.location
GROUP BY f.location, f.n, f.q1, f.median, f.q3
