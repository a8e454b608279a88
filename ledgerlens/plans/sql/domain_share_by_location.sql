WITH pairs AS (
  SELECT location, domain, CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY location, domain
)
SELECT location, domain, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY location) <> 0
            THEN total_value / CAST(sum(total_value) OVER (PARTITION BY location) AS DOUBLE) END AS share_of_location
FROM pairs
