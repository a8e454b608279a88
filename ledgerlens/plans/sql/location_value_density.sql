WITH k AS (
  SELECT location, CAST(value AS DOUBLE) AS x FROM typed_ledger
  WHERE location IS NOT NULL AND value IS NOT NULL
), s AS (
  SELECT location, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx
  FROM k GROUP BY location HAVING count(*) >= 2 AND stddev_samp(x) > 0
), b AS (
  SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s
), g AS (
  SELECT location, n, h, mn - 2.0 * h AS lo, mx + 2.0 * h AS hi, CAST(i AS INTEGER) AS grid_index
  FROM b, range(0, 100) t(i)
), d AS (
  SELECT g.location, g.grid_index,
         g.lo + g.grid_index * (g.hi - g.lo) / 99.0 AS grid_value,
         sum(exp(-0.5 * ((g.lo + g.grid_index * (g.hi - g.lo) / 99.0 - k.x) / g.h)
                       * ((g.lo + g.grid_index * (g.hi - g.lo) / 99.0 - k.x) / g.h)))
           / (g.n * g.h * sqrt(2 * pi())) AS density
  FROM g JOIN k ON g.location = k.location
  GROUP BY g.location, g.grid_index, g.lo, g.hi, g.h, g.n
)
SELECT location, grid_index, grid_value, density,
       density / max(density) OVER (PARTITION BY location) AS scaled_density
FROM d
