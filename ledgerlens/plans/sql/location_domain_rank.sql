WITH pairs AS (
  SELECT location, domain, CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY location, domain
)
SELECT a.location, a.domain, a.total_value,
       CASE WHEN a.total_value IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM pairs b
         WHERE b.location IS NOT DISTINCT FROM a.location AND b.total_value > a.total_value
       ) AS INTEGER) END AS rank_in_location
FROM pairs a
