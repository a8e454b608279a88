WITH c AS (
  SELECT txn_date,
         CASE WHEN trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' THEN upper(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS clean_domain,
         CAST(sum(value) AS BIGINT) AS total_value,
         CAST(sum(txn_count) AS BIGINT) AS total_transactions,
         count(*) AS lines
  FROM typed_ledger GROUP BY 1, 2
)
SELECT txn_date, clean_domain,
       coalesce(clean_domain IN (SELECT domain FROM domain_codes), FALSE) AS known,
       total_value, total_transactions, lines
FROM c
