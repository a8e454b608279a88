WITH pairs AS (
  SELECT location, domain, CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY location, domain
)
SELECT CAST(row_number() OVER (ORDER BY location DESC NULLS LAST, total_value DESC NULLS LAST, domain ASC NULLS FIRST) AS INTEGER) AS position,
       location, domain, total_value
FROM pairs
ORDER BY position
LIMIT 20
