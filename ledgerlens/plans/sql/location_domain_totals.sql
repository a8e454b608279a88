SELECT location, domain, CAST(sum(value) AS BIGINT) AS total_value
FROM typed_ledger
GROUP BY location, domain
ORDER BY location DESC NULLS LAST, total_value DESC NULLS LAST, domain ASC NULLS FIRST
