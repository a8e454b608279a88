WITH c AS (
  SELECT CASE WHEN trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' THEN upper(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS clean_domain,
         CAST(sum(txn_count) AS BIGINT) AS total_transactions,
         CAST(sum(value) AS BIGINT) AS total_value
  FROM typed_ledger GROUP BY 1
)
SELECT clean_domain,
       coalesce(clean_domain IN (SELECT domain FROM domain_codes), FALSE) AS known,
       total_transactions, total_value
FROM c
ORDER BY total_transactions DESC NULLS LAST, clean_domain ASC NULLS FIRST
