WITH pairs AS (
  SELECT domain, location, CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger
  WHERE domain IS NOT NULL AND location IS NOT NULL AND value IS NOT NULL
  GROUP BY domain, location
), ranked AS (
  SELECT domain, location, total_value,
         CAST(row_number() OVER (PARTITION BY domain ORDER BY total_value DESC, location ASC) AS INTEGER) AS position
  FROM pairs
)
SELECT domain, position, location, total_value FROM ranked WHERE position <= 3
